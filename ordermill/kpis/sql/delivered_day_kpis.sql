SELECT date,
       ((20000 * count(*) FILTER (delay <= 0) + count(*)) // (2 * count(*)) * 0.0001)
           ::DECIMAL(18, 4) AS on_time_rate,
       ((20000 * sum(if(delay > 0, delay, 0)) + count(*)) // (2 * count(*)) * 0.0001)
           ::DECIMAL(18, 4) AS avg_delivery_lag_days,
       count(*) AS delivered_orders
FROM (
    SELECT order_delivered_customer_date::DATE AS date,
           datediff('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM {{typed_orders}}
)
WHERE date IS NOT NULL
GROUP BY date
ORDER BY date
