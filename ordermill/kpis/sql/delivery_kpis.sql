SELECT date_key, avg(on_time::INT) AS on_time_rate,
       avg(if(delay > 0, delay, 0)) AS avg_delivery_lag_days,
       count(*) FILTER (delay > 0) AS late_orders
FROM (
    SELECT order_purchase_timestamp::DATE AS date_key,
           (order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE AS on_time,
           datediff('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM {{typed_orders}}
)
WHERE date_key IS NOT NULL
GROUP BY date_key
