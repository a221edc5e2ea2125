SELECT grouping(quarter, customer_state, category)::INT AS grouping_level,
       quarter, customer_state, category, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, count(*) AS items,
       sum(ifnull(price, 0))::DECIMAL(18, 2) AS gmv
FROM (
    SELECT *, date_trunc('quarter', month)::DATE AS quarter,
           ifnull(state, 'unknown') AS customer_state
    FROM {{dated_items}}
    LEFT JOIN (
        SELECT customer_id, min(nullif(customer_state, '')) AS state FROM raw_customers GROUP BY ALL
    ) USING (customer_id)
)
GROUP BY CUBE (quarter, customer_state, category)
HAVING items > 0
