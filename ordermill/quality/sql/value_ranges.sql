WITH verdicts (column_name, allowed) AS (
    SELECT 'price', list(price > 0) FROM raw_order_items
    UNION ALL SELECT 'freight_value', list(freight_value >= 0) FROM raw_order_items
    UNION ALL SELECT 'payment_value', list(payment_value >= 0) FROM raw_order_payments
    UNION ALL SELECT 'payment_installments', list(payment_installments >= 1) FROM raw_order_payments
    UNION ALL SELECT 'product_weight_g', list(product_weight_g > 0 AND isfinite(product_weight_g))
        FROM raw_products
    UNION ALL SELECT 'geolocation_lat', list(abs(geolocation_lat) <= 90) FROM raw_geolocation
    UNION ALL SELECT 'geolocation_lng', list(abs(geolocation_lng) <= 180) FROM raw_geolocation
    UNION ALL SELECT 'review_score', list(regexp_full_match(review_score, '[1-5]'))
        FROM raw_order_reviews
    UNION ALL SELECT 'order_status', list(order_status IN (
        'created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered', 'canceled',
        'unavailable'
    )) FROM raw_orders
)
SELECT column_name, ifnull(list_count(allowed), 0) AS checked_rows,
       ifnull(len(list_filter(allowed, lambda verdict: NOT verdict)), 0) AS failed_rows,
       failed_rows / nullif(checked_rows, 0) AS failure_rate, failed_rows = 0 AS passed
FROM verdicts
