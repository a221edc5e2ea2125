-- Grows each frequent set, in every basket that holds it, by one later category at a time.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS baskets
    FROM (
        SELECT DISTINCT order_id, category
        FROM raw_order_items
        JOIN {{product_categories}} USING (product_id)
        WHERE category IS NOT NULL
    )
), grown (order_id, chosen, baskets) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], baskets FROM members
    UNION ALL
    SELECT order_id, list_append(chosen, category), grown.baskets
    FROM grown
    JOIN members USING (order_id)
    WHERE category > ifnull(chosen[-1], '')
    QUALIFY count(*) OVER (PARTITION BY chosen, category) >= greatest(5, grown.baskets / 1000)
)
SELECT array_to_string(chosen, '|') AS categories, len(chosen)::INT AS set_size,
       count(*) AS orders, orders / baskets AS support
FROM grown
WHERE len(chosen) > 0
GROUP BY chosen, baskets
