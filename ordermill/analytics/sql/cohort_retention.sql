WITH dated AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           datediff('month', cohort_month, day) AS month_no,
           datediff('month', cohort_month, max(day) OVER ()) AS last_no
    FROM {{customer_orders}}
), grid AS (
    SELECT cohort_month, unnest(generate_series(0, max(last_no))) AS month_no,
           count(DISTINCT customer_id) AS cohort_size
    FROM dated
    GROUP BY cohort_month
)
SELECT cohort_month, month_no::INT AS month_no, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(ifnull(dated.paid, 0))::DECIMAL(18, 2) AS paid,
       (sum(sum(ifnull(dated.paid, 0))) OVER (PARTITION BY cohort_month ORDER BY month_no))
           ::DECIMAL(18, 2) AS cumulative_paid
FROM grid
LEFT JOIN dated USING (cohort_month, month_no)
GROUP BY cohort_month, month_no, cohort_size
