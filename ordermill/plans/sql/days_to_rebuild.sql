WITH changed AS (
    SELECT order_id, customer_id, order_purchase_timestamp::DATE AS date_key
    FROM {{changed_orders}}
    WHERE order_purchase_timestamp IS NOT NULL
), reached AS (
    SELECT DISTINCT [customer_id] AS buyer, order_purchase_timestamp::DATE AS date_key
    FROM {{merged_orders}} AS merged
    SEMI JOIN changed
        ON merged.customer_id IS NOT DISTINCT FROM changed.customer_id
        AND changed.date_key <= order_purchase_timestamp::DATE
)
SELECT date_key, count(DISTINCT order_id) AS changed_orders, count(buyer) AS affected_customers
FROM (FROM changed UNION ALL BY NAME FROM reached)
GROUP BY date_key
ORDER BY date_key
