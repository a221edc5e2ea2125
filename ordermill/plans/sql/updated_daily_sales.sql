SELECT *,
       EXISTS (FROM {{changed_orders}} WHERE order_purchase_timestamp::DATE = date_key) AS rebuilt
FROM {{daily_sales typed_orders=merged_orders}}
