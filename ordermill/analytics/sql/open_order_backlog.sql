WITH live AS (
    SELECT order_purchase_timestamp::DATE AS opened, order_delivered_customer_date::DATE AS closed,
           order_estimated_delivery_date::DATE AS promised
    FROM {{unique_orders}}
    ANTI JOIN (FROM raw_orders WHERE order_status IN ('canceled', 'unavailable')) USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS date_key
    FROM live
)
SELECT date_key, count(opened) AS open_orders,
       count(*) FILTER (promised < date_key) AS overdue_orders,
       avg(date_key - opened) AS avg_age_days
FROM calendar
LEFT JOIN live ON opened <= date_key AND ifnull(closed, DATE 'infinity') > date_key
GROUP BY date_key
