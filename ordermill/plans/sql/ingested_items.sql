SELECT record_id, status, kept[1] AS order_id, kept[2]::INT AS order_item_id,
       kept[3] AS product_id, kept[4] AS seller_id,
       list_transform(kept[5:5], lambda time_text: {{parsed_time}})[1] AS shipping_limit_date,
       kept[6]::DECIMAL(18, 2) AS price, kept[7]::DECIMAL(18, 2) AS freight_value
FROM (SELECT *, if(status = 'ok', fields, NULL) AS kept FROM {{classified_records}})
WHERE entity = 'order_items' AND status <> 'header'
