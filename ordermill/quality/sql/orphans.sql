WITH unmatched (table_name, column_name, missing_value) AS (
    SELECT 'order_items', 'order_id', order_id
        FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id
        FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id
        FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'orders', 'customer_id', customer_id
        FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id
        FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id
        FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix
        FROM raw_customers
        ANTI JOIN raw_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix
        FROM raw_sellers
        ANTI JOIN raw_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
)
SELECT *, count(*) AS row_count
FROM unmatched
WHERE missing_value IS NOT NULL
GROUP BY ALL
