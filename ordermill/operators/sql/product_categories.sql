SELECT product_id, min(nullif(product_category_name, '')) AS category
FROM raw_products
GROUP BY product_id
