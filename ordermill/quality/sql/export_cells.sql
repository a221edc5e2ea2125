-- One row per value of the exports.
WITH records (table_name, record) AS (
    SELECT 'orders', to_json(r) FROM raw_orders r
    UNION ALL SELECT 'order_items', to_json(r) FROM raw_order_items r
    UNION ALL SELECT 'order_payments', to_json(r) FROM raw_order_payments r
    UNION ALL SELECT 'order_reviews', to_json(r) FROM raw_order_reviews r
    UNION ALL SELECT 'customers', to_json(r) FROM raw_customers r
    UNION ALL SELECT 'products', to_json(r) FROM raw_products r
    UNION ALL SELECT 'sellers', to_json(r) FROM raw_sellers r
    UNION ALL SELECT 'geolocation', to_json(r) FROM raw_geolocation r
)
SELECT table_name, key AS column_name, value ->> '$' AS text,
       regexp_matches(key, '_(timestamp|at|date)$') AS is_time,
       is_time AND list_transform([text], lambda time_text: {{parsed_time}})[1] IS NULL
           AS is_unreadable
FROM records, json_each(record)
