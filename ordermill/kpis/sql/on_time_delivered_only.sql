SELECT purchase_date, count(order_delivered_customer_date) AS delivered_orders,
       sum(delivered_on_time)::BIGINT AS on_time_orders,
       on_time_orders / nullif(delivered_orders, 0) AS on_time_pct
FROM {{fact_orders}}
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date
