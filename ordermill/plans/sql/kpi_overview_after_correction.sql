WITH rebuilt AS (
    SELECT date_key, ifnull(avg(unsigned_score), 0) AS avg_review_score,
           count(review_creation_date) AS n_reviews,
           count(*) FILTER (review_score = '5') / count(*) AS pct_5_star
    FROM (SELECT DATE '2016-12-25' AS date_key)
    LEFT JOIN {{scored_reviews}} ON review_creation_date::DATE = date_key
    GROUP BY date_key
), corrected AS (
    SELECT * EXCLUDE (avg_review_score, n_reviews, pct_5_star)
    FROM {{kpi_overview typed_orders=merged_orders}}
)
SELECT * FROM {{kpi_overview}} ANTI JOIN rebuilt USING (date_key)
UNION ALL BY NAME
SELECT * REPLACE (
    ifnull(on_time_rate, 0) AS on_time_rate, ifnull(repeat_rate, 0) AS repeat_rate,
    ifnull(seller_rows, 0) AS seller_rows, ifnull(seller_gmv, 0) AS seller_gmv
)
FROM rebuilt LEFT JOIN corrected USING (date_key)
