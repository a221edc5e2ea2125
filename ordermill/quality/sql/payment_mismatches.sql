SELECT order_id, billed::DECIMAL(18, 2) AS billed, paid::DECIMAL(18, 2) AS paid,
       (ifnull(paid, 0) - ifnull(billed, 0))::DECIMAL(18, 2) AS difference,
       CASE
           WHEN billed IS NULL THEN 'no_items'
           WHEN paid IS NULL THEN 'no_payments'
           WHEN paid > billed THEN 'overpaid'
           ELSE 'underpaid'
       END AS problem
FROM (
    SELECT order_id, sum(ifnull(price, 0)) + sum(ifnull(freight_value, 0)) AS billed
    FROM raw_order_items
    GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, sum(ifnull(payment_value, 0)) AS paid FROM raw_order_payments GROUP BY order_id
) USING (order_id)
WHERE billed IS DISTINCT FROM paid
