SELECT date_key, coalesce(avg(unsigned_score), 0) AS avg_review_score,
       count(review_creation_date) AS n_reviews,
       count(*) FILTER (review_score = '5') / count(*) AS pct_5_star
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS date_key FROM {{typed_orders}})
LEFT JOIN {{scored_reviews}} ON review_creation_date::DATE = date_key
WHERE date_key IS NOT NULL
GROUP BY date_key
