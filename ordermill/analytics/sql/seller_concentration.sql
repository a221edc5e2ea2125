SELECT seller_id, gmv, row_number() OVER ranking AS sales_rank,
       (sum(gmv) OVER ranking)::DECIMAL(18, 2) AS cumulative_gmv,
       gmv::DOUBLE / nullif(sum(gmv) OVER (), 0) AS gmv_share,
       cumulative_gmv::DOUBLE / nullif(sum(gmv) OVER (), 0) AS cumulative_share
FROM (
    SELECT seller_id, sum(ifnull(price, 0))::DECIMAL(18, 2) AS gmv
    FROM raw_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
WINDOW ranking AS (ORDER BY gmv DESC, seller_id)
