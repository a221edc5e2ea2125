SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
           count(*) AS orders, sum(paid)::DECIMAL(18, 2) AS paid
    FROM {{customer_orders}}
    GROUP BY customer_id
)
