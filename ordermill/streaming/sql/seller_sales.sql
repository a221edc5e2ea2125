SELECT order_purchase_timestamp::DATE AS date_key, seller_id, count(DISTINCT order_id) AS orders,
       count(*) AS items, sum(price)::DECIMAL(18, 2) AS gmv
FROM {{typed_orders}}
JOIN raw_order_items USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL AND seller_id IS NOT NULL
GROUP BY ALL
