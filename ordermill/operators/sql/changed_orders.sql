SELECT * FROM {{typed_orders}} SEMI JOIN raw_order_updates USING (order_id)
UNION ALL
SELECT * FROM {{latest_versions}}
