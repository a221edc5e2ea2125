SELECT * FROM {{typed_orders}} ANTI JOIN raw_order_updates USING (order_id)
UNION ALL
SELECT * FROM {{latest_versions}}
