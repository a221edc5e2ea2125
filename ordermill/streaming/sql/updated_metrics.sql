WITH sold AS (
    SELECT purchase_date, ifnull(sum(total_items), 0)::BIGINT AS items,
           ifnull(sum(items_total), 0)::DECIMAL(18, 2) AS item_gmv
    FROM {{fact_orders typed_orders=merged_orders typed_items=merged_items}}
    GROUP BY purchase_date
)
SELECT metrics.*, items, item_gmv
FROM {{daily_marketplace_metrics
       typed_orders=merged_orders
       typed_payments=merged_payments
       typed_reviews=merged_reviews}} AS metrics
JOIN sold ON metrics.purchase_date IS NOT DISTINCT FROM sold.purchase_date
