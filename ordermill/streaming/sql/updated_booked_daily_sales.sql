SELECT * FROM {{booked_daily_sales typed_orders=merged_orders}}
