WITH sold AS (
    SELECT order_purchase_timestamp::DATE AS date_key, seller_id, order_id, price
    FROM {{typed_orders}}
    JOIN raw_order_items USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL AND seller_id IS NOT NULL
)
SELECT date_key, seller_id, count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(18, 2) AS gmv,
       gmv::DOUBLE / orders AS aov, coalesce(avg(unsigned_score), 0) AS avg_review_score
FROM (
    SELECT * FROM sold
    UNION ALL BY NAME
    SELECT date_key, seller_id, unsigned_score FROM sold JOIN {{scored_reviews}} USING (order_id)
)
GROUP BY date_key, seller_id
