WITH profile AS (
    SELECT * FROM {{null_rates}}
), counts (check_name, table_name, column_name, checked_rows, failed_rows, tolerance) AS (
    SELECT 'required', table_name, column_name, row_count,
           null_count + blank_count + unreadable_count, 0.05
    FROM profile
    WHERE table_name LIKE 'order%' AND column_name IN (
        'customer_id', 'order_status', 'order_purchase_timestamp', 'seller_id', 'price',
        'payment_value', 'review_score', 'review_creation_date'
    )
    UNION ALL
    SELECT 'range', table_name, column_name, checked_rows, failed_rows, 0.05
    FROM {{value_ranges}} JOIN profile USING (column_name)
    UNION ALL
    SELECT DISTINCT 'key', table_name, NULL, row_count, ifnull(failed, 0), 0.05
    FROM profile
    LEFT JOIN (
        SELECT table_name, sum(row_count) AS failed FROM {{key_problems}} GROUP BY ALL
    ) USING (table_name)
    WHERE table_name <> 'geolocation'
    UNION ALL
    SELECT 'link', table_name, column_name, row_count, ifnull(failed, 0), 0.10
    FROM profile
    LEFT JOIN (
        SELECT table_name, column_name, sum(row_count) AS failed FROM {{orphans}} GROUP BY ALL
    ) USING (table_name, column_name)
    WHERE table_name || '.' || column_name IN (
        'order_items.order_id', 'order_payments.order_id', 'order_reviews.order_id',
        'orders.customer_id', 'order_items.product_id', 'order_items.seller_id',
        'customers.customer_zip_code_prefix', 'sellers.seller_zip_code_prefix'
    )
    UNION ALL
    SELECT DISTINCT 'not_empty', table_name, NULL, row_count, 0, 0 FROM profile
), verdicts AS (
    SELECT check_name, table_name, column_name, checked_rows, failed_rows::BIGINT AS failed_rows,
           ifnull(failed_rows / nullif(checked_rows, 0), 0) AS failure_rate,
           tolerance::DOUBLE AS tolerance,
           if(check_name = 'not_empty', checked_rows > 0, failure_rate <= tolerance) AS passed
    FROM counts
)
SELECT * FROM verdicts
UNION ALL
SELECT 'overall', NULL, NULL, count(*), count(*) FILTER (NOT passed), avg((NOT passed)::INT), 0,
       bool_and(passed)
FROM verdicts
