-- DuckDB divides decimals as doubles, so the order value is rounded in whole cents.
SELECT *,
       (sign(gmv) * (((abs(gmv) * 200)::HUGEINT + orders_cnt) // (2 * orders_cnt)) * 0.01)
           ::DECIMAL(18, 2) AS aov
FROM (
    SELECT purchase_date AS date, count(DISTINCT order_id) AS orders_cnt,
           sum(ifnull(total_items, 0))::BIGINT AS items_qty,
           sum(ifnull(payment_total, 0))::DECIMAL(18, 2) AS gmv
    FROM {{booked_orders}}
    GROUP BY purchase_date
)
ORDER BY date NULLS LAST
