SELECT *, shipping_limit_date::DATE AS purchase_date
FROM {{typed_items}}
