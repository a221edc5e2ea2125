SELECT month, category,
       row_number() OVER (PARTITION BY month, category ORDER BY gmv DESC, product_id)::INT
           AS sales_rank,
       product_id, items, gmv,
       gmv::DOUBLE / nullif(sum(gmv) OVER (PARTITION BY month, category), 0) AS gmv_share
FROM (
    SELECT month, category, product_id, count(*) AS items,
           sum(ifnull(price, 0))::DECIMAL(18, 2) AS gmv
    FROM {{dated_items}}
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
