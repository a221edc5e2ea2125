SELECT * FROM {{kpi_overview typed_orders=merged_orders}}
