SELECT order_id, min(COLUMNS(* EXCLUDE order_id))
FROM {{typed_orders}}
GROUP BY order_id
