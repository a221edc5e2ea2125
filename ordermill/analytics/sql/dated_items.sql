-- The item rows of orders with a purchase time, each with its order and its product's category.
SELECT * REPLACE (ifnull(category, 'unknown') AS category),
       date_trunc('month', order_purchase_timestamp)::DATE AS month
FROM {{typed_items}}
JOIN {{unique_orders}} USING (order_id)
LEFT JOIN {{product_categories}} USING (product_id)
WHERE order_purchase_timestamp IS NOT NULL
