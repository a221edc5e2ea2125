WITH priced AS (
    SELECT *, (price * 100)::BIGINT AS cents, median(cents) OVER product AS median_cents
    FROM raw_order_items
    WHERE product_id IS NOT NULL AND price > 0
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(*) OVER product >= 3
)
SELECT order_id, order_item_id, product_id, seller_id, price, median_cents / 100 AS median_price,
       cents / median_cents AS price_ratio
FROM priced
WHERE cents >= median_cents * 10 OR cents::DOUBLE * 10 <= median_cents
