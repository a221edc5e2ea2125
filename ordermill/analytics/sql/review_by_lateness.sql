SELECT if(delay < 0, 0, delay)::INT AS days_late, count(DISTINCT order_id) AS orders,
       count(*) AS n_reviews, avg(star_score) AS avg_review_score,
       avg((star_score = 5)::INT) AS pct_5_star, avg((star_score = 1)::INT) AS pct_1_star
FROM {{scored_reviews}}
JOIN (
    SELECT order_id,
           datediff('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM {{unique_orders}}
) USING (order_id)
WHERE star_score IS NOT NULL
GROUP BY ALL
