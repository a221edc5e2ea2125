SELECT * FROM {{daily_customer typed_orders=merged_orders}}
