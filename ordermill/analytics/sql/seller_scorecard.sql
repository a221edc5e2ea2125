WITH sold AS (
    SELECT * FROM {{dated_items}} WHERE seller_id IS NOT NULL
), rated AS (
    SELECT seller_id, month, avg(star_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, month, order_id FROM sold)
    JOIN {{scored_reviews}} USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, month, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(ifnull(price, 0))::DECIMAL(18, 2) AS gmv,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date)
           AS late_dispatch_orders,
       count(DISTINCT order_id)
           FILTER (order_delivered_customer_date > order_estimated_delivery_date)
           AS late_delivery_orders,
       avg_review_score
FROM sold
LEFT JOIN rated USING (seller_id, month)
GROUP BY ALL
