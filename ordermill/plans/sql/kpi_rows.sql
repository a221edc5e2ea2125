-- The rows of all five KPI tables, each with its measures as one list.
SELECT 'seller_kpis' AS table_name, date_key, seller_id,
       [orders, gmv, aov, avg_review_score]::DOUBLE[] AS measures
FROM {{seller_kpis}}
UNION ALL
SELECT 'daily_sales', date_key, '', [orders, items, gmv, freight, aov] FROM {{daily_sales}}
UNION ALL
SELECT 'delivery_kpis', date_key, '', [on_time_rate, avg_delivery_lag_days, late_orders]
FROM {{delivery_kpis}}
UNION ALL
SELECT 'review_kpis', date_key, '', [avg_review_score, n_reviews, pct_5_star] FROM {{review_kpis}}
UNION ALL
SELECT 'daily_customer', date_key, '', [new_customers, repeat_customers, repeat_rate]
FROM {{daily_customer}}
