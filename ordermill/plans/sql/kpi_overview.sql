SELECT * REPLACE (
    ifnull(seller_rows, 0) AS seller_rows, ifnull(seller_gmv, 0)::DECIMAL(18, 2) AS seller_gmv
)
FROM {{daily_sales}}
JOIN {{delivery_kpis}} USING (date_key)
JOIN {{review_kpis}} USING (date_key)
JOIN {{daily_customer}} USING (date_key)
LEFT JOIN (
    SELECT date_key, count(*) AS seller_rows, sum(gmv) AS seller_gmv
    FROM {{seller_kpis}}
    GROUP BY date_key
) USING (date_key)
