SELECT order_id, order_item_id, product_id, seller_id,
       list_transform([COLUMNS('_date$')], lambda time_text: {{parsed_time}})[1],
       price, freight_value
FROM raw_order_items
