WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
), edges AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS weight
    FROM members AS a
    JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT product_id, count(*) AS neighbours, sum(weight)::BIGINT AS strength,
           count(*) OVER () AS node_count
    FROM edges
    GROUP BY product_id
), ranks (step, product_id, score) AS (
    SELECT 0, product_id, 1 / node_count FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15::DOUBLE / node_count + 0.85 * sum(score * weight / strength)
    FROM ranks
    JOIN edges USING (product_id)
    JOIN nodes USING (product_id)
    WHERE step < 20
    GROUP BY step, neighbour, node_count
)
SELECT product_id, neighbours, strength, score
FROM nodes
JOIN ranks USING (product_id)
WHERE step = 20
