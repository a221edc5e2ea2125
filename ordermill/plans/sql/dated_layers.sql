WITH order_days AS (
    SELECT order_id, min(order_purchase_timestamp::DATE) AS day FROM {{typed_orders}} GROUP BY ALL
), stored (table_name, partition_date, amount) AS (
    SELECT 'order_items', day, price FROM raw_order_items LEFT JOIN order_days USING (order_id)
    UNION ALL
    SELECT 'order_payments', day, payment_value
    FROM raw_order_payments LEFT JOIN order_days USING (order_id)
    UNION ALL SELECT 'orders', order_purchase_timestamp::DATE, NULL FROM {{typed_orders}}
    UNION ALL SELECT 'order_reviews', review_creation_date::DATE, NULL FROM {{typed_reviews}}
    UNION ALL SELECT 'fact_orders', purchase_date, payment_total FROM {{fact_orders}}
    UNION ALL SELECT 'fact_order_items', purchase_date, price FROM {{fact_order_items}}
    UNION ALL
    SELECT 'daily_marketplace_metrics', purchase_date, gmv FROM {{daily_marketplace_metrics}}
)
SELECT table_name, partition_date, count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS amount
FROM stored
GROUP BY ALL
