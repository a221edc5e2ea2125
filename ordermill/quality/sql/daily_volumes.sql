WITH dated (table_name, date_key) AS (
    SELECT 'orders', order_purchase_timestamp::DATE FROM {{typed_orders}}
    UNION ALL SELECT 'order_items', shipping_limit_date::DATE FROM {{typed_items}}
    UNION ALL SELECT 'order_reviews', review_creation_date::DATE FROM {{typed_reviews}}
), calendar AS (
    SELECT table_name, unnest(generate_series(
        min(date_key),
        greatest(max(date_key), (SELECT max(date_key) FROM dated WHERE table_name = 'orders')),
        INTERVAL 1 DAY
    ))::DATE AS date_key
    FROM dated
    GROUP BY table_name
), counted AS (
    SELECT table_name, date_key, count(dated.date_key) AS row_count
    FROM calendar LEFT JOIN dated USING (table_name, date_key)
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT if(count(*) = 5, median(earlier.row_count)::BIGINT, NULL)
        FROM counted AS earlier
        WHERE earlier.table_name = counted.table_name
          AND counted.date_key - earlier.date_key IN (7, 14, 21, 28, 35)
    ) AS usual_rows
    FROM counted
)
SELECT *, CASE
    WHEN usual_rows IS NULL THEN 'unrated'
    WHEN abs(row_count - usual_rows) <= 4 * sqrt(usual_rows + 1) THEN 'usual'
    WHEN row_count = 0 THEN 'gap'
    WHEN row_count * 1.5 < usual_rows THEN 'drop'
    WHEN row_count > usual_rows * 1.5 THEN 'spike'
    ELSE 'usual'
END AS verdict
FROM compared
