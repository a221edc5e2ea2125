SELECT * FROM {{typed_payments}} ANTI JOIN raw_payment_updates USING (order_id, payment_sequential)
UNION ALL
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM raw_payment_updates
QUALIFY change_type <> 'delete' AND row_number() OVER (
    PARTITION BY order_id, payment_sequential ORDER BY changed_at DESC, update_id DESC
) = 1
