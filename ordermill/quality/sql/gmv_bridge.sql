SELECT date_key, item_gmv, freight,
       (payment_gmv - item_gmv - freight)::DECIMAL(18, 2) AS payment_gap, payment_gmv,
       (payment_gmv - booked_gmv)::DECIMAL(18, 2) AS unbooked_gmv, booked_gmv
FROM (
    SELECT date_key, by_items.gmv AS item_gmv, freight, ifnull(by_payments.gmv, 0) AS payment_gmv,
           ifnull(booked.gmv, 0) AS booked_gmv
    FROM {{daily_sales}} AS by_items
    JOIN {{daily_marketplace_metrics}} AS by_payments ON purchase_date = date_key
    LEFT JOIN {{booked_daily_sales}} AS booked ON date = date_key
)
