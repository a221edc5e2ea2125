SELECT month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(ifnull(payment_value, 0))::DECIMAL(18, 2) AS paid,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY month), 0) AS paid_share,
       avg(payment_installments) AS avg_installments
FROM raw_order_payments
JOIN (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM {{unique_orders}}
) USING (order_id)
WHERE month IS NOT NULL
GROUP BY month, payment_type
