SELECT placed.*, sold.* EXCLUDE order_id, paid.* EXCLUDE order_id,
       order_purchase_timestamp::DATE AS purchase_date,
       ((order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE)::INT
           AS delivered_on_time
FROM {{typed_orders}} AS placed
LEFT JOIN (
    SELECT order_id, count(*) AS total_items, count(DISTINCT seller_id) AS seller_count,
           sum(price)::DECIMAL(18, 2) AS items_total,
           sum(freight_value)::DECIMAL(18, 2) AS freight_total
    FROM {{typed_items}}
    GROUP BY order_id
) AS sold USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value)::DECIMAL(18, 2) AS payment_total,
           count(*) AS payment_instruments
    FROM {{typed_payments}}
    GROUP BY order_id
) AS paid USING (order_id)
