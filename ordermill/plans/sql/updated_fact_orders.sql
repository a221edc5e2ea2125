SELECT * FROM {{fact_orders typed_orders=merged_orders}}
