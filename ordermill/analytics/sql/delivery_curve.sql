WITH live AS (
    SELECT order_purchase_timestamp::DATE AS opened,
           order_delivered_customer_date::DATE AS closed, max(opened) OVER () AS today
    FROM {{unique_orders}}
    ANTI JOIN (
        SELECT order_id FROM raw_orders WHERE order_status IN ('canceled', 'unavailable')
    ) USING (order_id)
    WHERE opened IS NOT NULL AND (closed IS NULL OR closed >= opened)
), watched AS (
    SELECT date_trunc('month', opened)::DATE AS month, closed IS NOT NULL AS is_delivered,
           (ifnull(closed, today) - opened)::INT AS days
    FROM live
), steps AS (
    SELECT month, days,
           (
               SELECT count(*) FROM watched AS other
               WHERE other.month = watched.month AND other.days >= watched.days
           ) AS waiting_orders,
           count(*) AS delivered_orders
    FROM watched
    WHERE is_delivered
    GROUP BY month, days
)
SELECT *, 1 - product(1 - delivered_orders / waiting_orders) OVER (PARTITION BY month ORDER BY days)
    AS delivered_share
FROM steps
