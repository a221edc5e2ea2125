SELECT * EXCLUDE (update_id, changed_at, landed_at)
FROM {{typed_order_updates}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
