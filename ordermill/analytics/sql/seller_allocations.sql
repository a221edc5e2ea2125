WITH weighted AS (
    SELECT order_id, seller_id, billed, paid, (abs(paid) * 100)::HUGEINT AS cents,
           if(max(billed) OVER (PARTITION BY order_id) > 0, greatest(billed, 0) * 100, 1)::HUGEINT
               AS weight
    FROM (
        SELECT order_id, seller_id,
               (sum(ifnull(price, 0)) + sum(ifnull(freight_value, 0))) AS billed
        FROM raw_order_items
        GROUP BY ALL
    )
    JOIN (
        SELECT order_id, sum(ifnull(payment_value, 0)) AS paid FROM raw_order_payments GROUP BY ALL
    ) USING (order_id)
), shares AS (
    SELECT *, cents * weight // sum(weight) OVER (PARTITION BY order_id) AS share,
           cents * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), turns AS (
    SELECT *, cents - sum(share) OVER (PARTITION BY order_id) AS leftover,
           row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id NULLS LAST)
               AS turn
    FROM shares
)
SELECT order_id, seller_id, billed::DECIMAL(18, 2) AS billed,
       (sign(paid) * (share + (turn <= leftover)::INT) * 0.01)::DECIMAL(18, 2) AS allocated
FROM turns
