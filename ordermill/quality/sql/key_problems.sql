WITH keyed (table_name, key_id, key_seq, parts, content) AS (
    SELECT 'orders', order_id, NULL::INT, 1, to_json(raw_orders) FROM raw_orders
    UNION ALL SELECT 'order_items', order_id, order_item_id, 2, to_json(r) FROM raw_order_items r
    UNION ALL SELECT 'order_payments', order_id, payment_sequential, 2, to_json(r)
        FROM raw_order_payments r
    UNION ALL SELECT 'order_reviews', review_id, NULL, 1, to_json(r) FROM raw_order_reviews r
    UNION ALL SELECT 'customers', customer_id, NULL, 1, to_json(r) FROM raw_customers r
    UNION ALL SELECT 'products', product_id, NULL, 1, to_json(r) FROM raw_products r
    UNION ALL SELECT 'sellers', seller_id, NULL, 1, to_json(r) FROM raw_sellers r
)
SELECT table_name, key_id, key_seq, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
       CASE
           WHEN key_id IS NULL OR (parts = 2 AND key_seq IS NULL) THEN 'null_key'
           WHEN distinct_rows = 1 THEN 'repeated_row'
           ELSE 'conflict'
       END AS problem
FROM keyed
GROUP BY table_name, key_id, key_seq, parts
HAVING row_count > 1 OR problem = 'null_key'
