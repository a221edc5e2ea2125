WITH fact AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY purchase_date NULLS FIRST) AS so_far
    FROM {{fact_orders}}
), daily AS (
    SELECT purchase_date, count(DISTINCT order_id) AS orders,
           sum(payment_total)::DECIMAL(18, 2) AS gmv,
           count(DISTINCT customer_id) AS active_customers,
           avg(delivered_on_time) AS on_time_pct,
           count(DISTINCT [customer_id]) FILTER (so_far >= 2 AND purchase_date IS NOT NULL)
               AS repeat_customers
    FROM fact
    GROUP BY purchase_date
), rated AS (
    SELECT review_creation_date::DATE AS purchase_date, avg(signed_score) AS score
    FROM {{scored_reviews}}
    GROUP BY ALL
)
SELECT purchase_date, orders, gmv, active_customers, on_time_pct, gmv::DOUBLE / orders AS aov,
       coalesce(score, 0) AS avg_review, repeat_customers,
       coalesce(repeat_customers / nullif(active_customers, 0), 0) AS repeat_purchase_pct
FROM daily
LEFT JOIN rated USING (purchase_date)
