SELECT *
FROM (
    SELECT DISTINCT order_id, customer_id, purchase_date, total_items::INT AS total_items,
           seller_count::INT AS seller_count, items_total, freight_total, payment_total,
           delivered_on_time
    FROM {{fact_orders}}
)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
