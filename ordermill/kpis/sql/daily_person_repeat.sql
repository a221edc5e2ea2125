WITH visits AS (
    SELECT DISTINCT person, order_purchase_timestamp::DATE AS date_key,
           min(order_purchase_timestamp::DATE) OVER (PARTITION BY person) AS first_day
    FROM {{typed_orders}}
    JOIN (
        SELECT customer_id, min(customer_unique_id) AS person FROM raw_customers GROUP BY ALL
    ) USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND person IS NOT NULL
)
SELECT date_key, count(*) FILTER (date_key = first_day) AS new_persons,
       count(*) FILTER (date_key > first_day) AS repeat_persons,
       repeat_persons / count(*) AS repeat_rate
FROM visits
GROUP BY date_key
