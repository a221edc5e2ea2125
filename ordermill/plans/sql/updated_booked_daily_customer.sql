SELECT * FROM {{booked_daily_customer typed_orders=merged_orders}}
