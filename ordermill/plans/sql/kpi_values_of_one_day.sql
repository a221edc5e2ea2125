WITH wanted AS (
    SELECT DATE '2017-10-01' AS date_key
), sales AS (
    SELECT date_key, COLUMNS(* EXCLUDE date_key)::DOUBLE
    FROM {{daily_sales}} SEMI JOIN wanted USING (date_key)
), sellers AS (
    SELECT date_key, seller_id, COLUMNS(* EXCLUDE (date_key, seller_id))::DOUBLE
    FROM {{seller_kpis}} SEMI JOIN wanted USING (date_key)
), deliveries AS (
    SELECT date_key, ifnull(on_time_rate, 0) AS on_time_rate, avg_delivery_lag_days, late_orders
    FROM wanted LEFT JOIN {{delivery_kpis}} USING (date_key)
), buyers AS (
    SELECT date_key, new_customers, repeat_customers, ifnull(repeat_rate, 0) AS repeat_rate
    FROM wanted LEFT JOIN {{daily_customer}} USING (date_key)
), ratings AS (
    SELECT date_key, ifnull(avg(unsigned_score), 0) AS avg_review_score,
           count(review_creation_date) AS n_reviews,
           count(*) FILTER (review_score = '5') / count(*) AS pct_5_star
    FROM wanted LEFT JOIN {{scored_reviews}} ON review_creation_date::DATE = date_key
    GROUP BY date_key
)
SELECT 'seller_kpis' AS table_name, *
FROM sellers UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (date_key, seller_id))))
UNION ALL BY NAME
SELECT 'daily_sales' AS table_name, *
FROM sales UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE date_key)))
UNION ALL BY NAME
SELECT 'delivery_kpis' AS table_name, *
FROM deliveries UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE date_key)))
UNION ALL BY NAME
SELECT 'daily_customer' AS table_name, *
FROM buyers UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE date_key)))
UNION ALL BY NAME
SELECT 'review_kpis' AS table_name, *
FROM ratings UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE date_key)))
