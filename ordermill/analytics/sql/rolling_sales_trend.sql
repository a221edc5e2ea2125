WITH sales AS {{daily_sales}}, calendar AS (
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS today,
           min(date_key) AS first_day
    FROM sales
)
SELECT today AS date_key,
       sum(if(age = 0, past.orders, 0))::BIGINT AS orders,
       sum(if(age = 0, past.gmv, 0))::DECIMAL(18, 2) AS gmv,
       sum(if(age < 7, past.orders, 0))::BIGINT AS orders_7d,
       sum(if(age < 7, past.gmv, 0))::DECIMAL(18, 2) AS gmv_7d,
       sum(if(age < 28, past.gmv, 0))::DECIMAL(18, 2) AS gmv_28d,
       gmv_7d::DOUBLE / nullif(orders_7d, 0) AS aov_7d,
       sum(if(age < day(today), past.gmv, 0))::DECIMAL(18, 2) AS gmv_month_to_date,
       if(today - first_day >= 364, sum(if(age = 364, past.gmv, 0)), NULL)::DECIMAL(18, 2)
           AS gmv_year_ago
FROM (SELECT *, today - date_key AS age FROM calendar JOIN sales ON date_key <= today) AS past
GROUP BY today, first_day
