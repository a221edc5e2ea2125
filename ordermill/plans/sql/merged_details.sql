SELECT 'order_items' AS table_name, * FROM {{merged_items}}
UNION ALL BY NAME SELECT 'order_payments' AS table_name, * FROM {{merged_payments}}
UNION ALL BY NAME SELECT 'order_reviews' AS table_name, * FROM {{merged_reviews}}
