SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
       day(date)::INT AS day, strftime(date, '%a') AS dow
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS date FROM {{typed_orders}})
