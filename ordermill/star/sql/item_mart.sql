SELECT sold.* EXCLUDE shipping_limit_date, placed.customer_id, order_status, purchase_date,
       delivered_on_time,
       (SELECT ifnull(min(nullif(customer_state, '')), 'unknown') FROM raw_customers
        WHERE customer_id = placed.customer_id) AS customer_state,
       (SELECT ifnull(min(nullif(seller_state, '')), 'unknown') FROM raw_sellers
        WHERE seller_id = sold.seller_id) AS seller_state,
       (SELECT ifnull(min(nullif(product_category_name, '')), 'unknown') FROM raw_products
        WHERE product_id = sold.product_id) AS category,
       (SELECT avg(star_score) FROM {{scored_reviews}}
        WHERE order_id = sold.order_id) AS order_review_score
FROM raw_order_items AS sold
LEFT JOIN {{fact_orders typed_orders=unique_orders}} AS placed ON placed.order_id = sold.order_id
