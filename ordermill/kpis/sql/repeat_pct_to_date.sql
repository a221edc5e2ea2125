WITH placed AS (
    SELECT customer_id, order_id, order_purchase_timestamp::DATE AS purchase_date
    FROM {{typed_orders}}
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), numbered AS (
    SELECT min(purchase_date) AS since,
           row_number() OVER (PARTITION BY customer_id ORDER BY min(purchase_date)) AS order_no
    FROM placed
    GROUP BY customer_id, order_id
)
SELECT purchase_date, count(*) FILTER (order_no = 1) AS customers_to_date,
       count(*) FILTER (order_no = 2) AS repeat_customers_to_date,
       repeat_customers_to_date / customers_to_date AS repeat_pct
FROM (SELECT DISTINCT purchase_date FROM placed)
JOIN numbered ON since <= purchase_date
GROUP BY purchase_date
