SELECT date_trunc('hour', changed_at) AS hour_start, order_status,
       count(DISTINCT update_id) AS updates
FROM {{typed_order_updates}}
GROUP BY ALL
