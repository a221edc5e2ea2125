SELECT *
FROM {{fact_orders}}
WHERE purchase_date BETWEEN DATE '2017-11-01' AND DATE '2017-11-30'
