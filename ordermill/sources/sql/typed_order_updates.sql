SELECT update_id,
       changed_at AT TIME ZONE 'UTC' AS changed_at,
       landed_at AT TIME ZONE 'UTC' AS landed_at,
       order_id, customer_id, order_status,
       list_transform(
           [COLUMNS('^order_.*_(timestamp|at|date)$')], lambda time_text: {{parsed_time}}
       )[1]
FROM raw_order_updates
