SELECT ifnull(origin, 'unknown') AS seller_state, ifnull(destination, 'unknown') AS customer_state,
       count(*) AS shipments, sum(charged)::DECIMAL(18, 2) AS freight,
       count(days) AS delivered_shipments, avg(days) AS avg_delivery_days,
       avg((punctual IS TRUE)::INT) FILTER (days IS NOT NULL) AS on_time_rate
FROM (
    SELECT order_id, seller_id, sum(ifnull(freight_value, 0)) AS charged
    FROM raw_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT order_id, customer_id,
           datediff('day', order_purchase_timestamp, order_delivered_customer_date) AS days,
           order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE AS punctual
    FROM {{unique_orders}}
) USING (order_id)
LEFT JOIN (
    SELECT seller_id, min(nullif(seller_state, '')) AS origin FROM raw_sellers GROUP BY ALL
) USING (seller_id)
LEFT JOIN (
    SELECT customer_id, min(nullif(customer_state, '')) AS destination
    FROM raw_customers
    GROUP BY ALL
) USING (customer_id)
GROUP BY ALL
