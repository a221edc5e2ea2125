SELECT *
FROM (
    SELECT order_id, customer_id,
           concat_ws(
               ',',
               if(purchased IS NULL, 'no_purchase_time', NULL),
               if(customer_id IN (SELECT customer_id FROM raw_customers), NULL, 'unknown_customer'),
               if(count(*) OVER (PARTITION BY order_id) > 1, 'repeated_order', NULL),
               if(approved < purchased OR dispatched < greatest(purchased, approved)
                      OR delivered < greatest(purchased, approved, dispatched),
                  'times_out_of_order', NULL),
               if(status = 'delivered' AND delivered IS NULL, 'delivered_without_time', NULL)
           ) AS reasons
    FROM {{typed_orders}}
        AS staged (order_id, customer_id, status, purchased, approved, dispatched, delivered)
)
WHERE reasons <> ''
