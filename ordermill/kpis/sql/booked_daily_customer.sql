WITH visits AS (
    SELECT DISTINCT customer_id, purchase_date AS date,
           min(purchase_date) OVER (PARTITION BY customer_id) AS first_day
    FROM {{booked_orders}}
    WHERE customer_id IS NOT NULL
)
SELECT date, count(*) FILTER (date = first_day) AS new_customers,
       count(*) FILTER (date > first_day) AS repeat_customers,
       ((20000 * repeat_customers + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(18, 4)
           AS repeat_rate
FROM visits
GROUP BY date
ORDER BY date NULLS LAST
