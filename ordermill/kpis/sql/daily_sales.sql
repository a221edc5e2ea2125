SELECT *, gmv::DOUBLE / orders AS aov
FROM (
    SELECT order_purchase_timestamp::DATE AS date_key, count(DISTINCT order_id) AS orders,
           count(order_item_id) AS items,
           sum(ifnull(price, 0))::DECIMAL(18, 2) AS gmv,
           sum(ifnull(freight_value, 0))::DECIMAL(18, 2) AS freight
    FROM {{typed_orders}}
    LEFT JOIN raw_order_items USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
