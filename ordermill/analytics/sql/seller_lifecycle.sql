WITH sales AS (
    SELECT seller_id, month, ifnull(sum(price), 0) AS gmv
    FROM {{dated_items}}
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT month, gmv AS sold, sold_before,
           month = min(month) OVER (PARTITION BY seller_id) AS is_first
    FROM sales
    FULL JOIN (
        SELECT seller_id, (month + INTERVAL 1 MONTH)::DATE AS month, gmv AS sold_before FROM sales
    ) USING (seller_id, month)
)
SELECT month,
       count(*) FILTER (is_first) AS new_sellers,
       count(sold + sold_before) AS retained_sellers,
       count(*) FILTER (sold_before IS NULL AND NOT is_first) AS returning_sellers,
       count(*) FILTER (sold IS NULL) AS lost_sellers,
       ifnull(sum(sold) FILTER (is_first), 0)::DECIMAL(18, 2) AS new_change,
       ifnull(sum(sold - sold_before), 0)::DECIMAL(18, 2) AS retained_change,
       ifnull(sum(sold) FILTER (sold_before IS NULL AND NOT is_first), 0)::DECIMAL(18, 2)
           AS returning_change,
       ifnull(-sum(sold_before) FILTER (sold IS NULL), 0)::DECIMAL(18, 2) AS lost_change,
       ifnull(sum(sold), 0)::DECIMAL(18, 2) AS gmv
FROM steps
WHERE month <= (SELECT max(month) FROM sales)
GROUP BY month
