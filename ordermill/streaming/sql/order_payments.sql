SELECT order_id, customer_id, order_purchase_timestamp::DATE AS purchase_date, payment_sequential,
       payment_type, payment_value
FROM {{typed_orders}}
JOIN raw_order_payments USING (order_id)
