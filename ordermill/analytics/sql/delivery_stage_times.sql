SELECT month, stage, count(*) AS orders, count(*) FILTER (hours >= 0) AS measured_orders,
       count(*) FILTER (hours < 0) AS negative_orders,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM (
    SELECT date_trunc('month', purchased)::DATE AS month,
           unnest(['approval', 'dispatch', 'transit', 'total']) AS stage,
           epoch(unnest([approved - purchased, dispatched - approved, delivered - dispatched,
                         delivered - purchased])) / 3600 AS hours
    FROM {{unique_orders}}
        AS staged (order_id, customer_id, status, purchased, approved, dispatched, delivered)
    WHERE purchased IS NOT NULL
)
GROUP BY month, stage
