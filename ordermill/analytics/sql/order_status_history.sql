WITH versions AS (
    SELECT order_id, min(order_status) AS order_status FROM raw_orders GROUP BY order_id
    UNION BY NAME
    SELECT order_id, order_status, changed_at, update_id FROM {{typed_order_updates}}
), openings AS (
    FROM versions
    QUALIFY [order_status] IS DISTINCT FROM
        lag([order_status]) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT order_id, (row_number() OVER history)::INT AS period_no, order_status,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
