SELECT *
FROM {{fact_orders}}
WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
