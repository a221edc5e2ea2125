SELECT * FROM {{typed_items}} ANTI JOIN raw_item_updates USING (order_id, order_item_id)
UNION ALL
SELECT order_id, order_item_id, product_id, seller_id,
       list_transform([COLUMNS('_date$')], lambda time_text: {{parsed_time}})[1],
       price, freight_value
FROM raw_item_updates
QUALIFY change_type <> 'delete' AND row_number() OVER (
    PARTITION BY order_id, order_item_id ORDER BY changed_at DESC, update_id DESC
) = 1
