SELECT * FROM {{delivered_day_kpis typed_orders=merged_orders}}
