-- Everything is computed afresh for the exports alone and for each day on which something landed.
WITH days AS (
    SELECT '-infinity'::DATE AS landed_day
    UNION SELECT (landed_at AT TIME ZONE 'UTC')::DATE FROM raw_order_updates
    UNION SELECT (landed_at AT TIME ZONE 'UTC')::DATE FROM raw_item_updates
    UNION SELECT (landed_at AT TIME ZONE 'UTC')::DATE FROM raw_payment_updates
), known_orders AS (
    SELECT landed_day, order_id, order_status, order_purchase_timestamp::DATE AS date
    FROM (FROM {{typed_orders}} UNION ALL BY NAME SELECT DISTINCT * FROM {{typed_order_updates}})
    JOIN days ON ifnull(landed_at::DATE, '-infinity') <= landed_day
    QUALIFY rank() OVER (
        PARTITION BY landed_day, order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
), details AS (
    SELECT order_id, order_item_id AS place, 1 AS units FROM raw_order_items
    UNION ALL BY NAME SELECT DISTINCT *, order_item_id AS place, 1 AS units FROM raw_item_updates
    UNION ALL BY NAME SELECT *, payment_sequential AS place, 0 AS units FROM raw_order_payments
    UNION ALL BY NAME
    SELECT DISTINCT *, payment_sequential AS place, 0 AS units FROM raw_payment_updates
), known_details AS (
    SELECT landed_day, order_id, units, payment_value
    FROM details
    JOIN days ON ifnull((landed_at AT TIME ZONE 'UTC')::DATE, '-infinity') <= landed_day
    QUALIFY change_type IS DISTINCT FROM 'delete' AND rank() OVER (
        PARTITION BY landed_day, units, order_id, place
        ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
), booked AS (
    SELECT landed_day, date, order_id, units, payment_value
    FROM known_orders LEFT JOIN known_details USING (landed_day, order_id)
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
    UNION ALL
    SELECT landed_day, date, NULL, 0, 0 FROM days, (SELECT DISTINCT date FROM known_orders)
), sales AS (
    SELECT landed_day, date, count(DISTINCT order_id) AS orders_cnt,
           sum(units)::BIGINT AS items_qty, sum(payment_value)::DECIMAL(18, 2) AS gmv
    FROM booked
    GROUP BY ALL
)
SELECT *, orders_cnt - lag(orders_cnt) OVER earlier AS orders_change,
       items_qty - lag(items_qty) OVER earlier AS items_change,
       (gmv - lag(gmv) OVER earlier)::DECIMAL(18, 2) AS gmv_change
FROM sales
WINDOW earlier AS (PARTITION BY date ORDER BY landed_day)
QUALIFY orders_change <> 0 OR items_change <> 0 OR gmv_change <> 0
