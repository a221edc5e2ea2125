SELECT date, any_value(COLUMNS(* EXCLUDE date))
FROM (
    FROM {{booked_daily_sales}}
    UNION ALL BY NAME FROM {{booked_daily_customer}}
    UNION ALL BY NAME FROM {{delivered_day_kpis}}
    UNION ALL BY NAME FROM {{review_day_kpis}}
)
GROUP BY date
