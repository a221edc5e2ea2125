WITH RECURSIVE linked AS (
    SELECT DISTINCT one.customer_id AS account, other.customer_id AS neighbour
    FROM raw_customers AS one
    JOIN raw_customers AS other USING (customer_unique_id)
    WHERE customer_unique_id <> '' AND other.customer_id IS NOT NULL
), reachable (customer_id, account) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, neighbour FROM reachable JOIN linked USING (account)
)
SELECT customer_id, min(account) AS buyer_id, count(*) AS group_accounts
FROM reachable
GROUP BY customer_id
