-- The orders with a customer and a purchase time, each with what was paid for it.
SELECT customer_id, order_purchase_timestamp::DATE AS day, ifnull(paid, 0) AS paid
FROM {{unique_orders}}
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid FROM raw_order_payments GROUP BY order_id
) USING (order_id)
WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
