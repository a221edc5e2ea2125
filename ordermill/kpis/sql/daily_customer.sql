WITH visits AS (
    SELECT DISTINCT customer_id, order_purchase_timestamp::DATE AS date_key,
           min(order_purchase_timestamp::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM {{typed_orders}}
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT date_key, count(*) FILTER (date_key = first_day) AS new_customers,
       count(*) FILTER (date_key > first_day) AS repeat_customers,
       coalesce(repeat_customers / nullif(count(customer_id), 0), 0) AS repeat_rate
FROM visits
GROUP BY date_key
