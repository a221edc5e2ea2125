SELECT order_id, customer_id, order_status,
       list_transform([COLUMNS('_(timestamp|at|date)$')], lambda time_text: {{parsed_time}})[1]
FROM raw_orders
