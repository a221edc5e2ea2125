WITH centres AS (
    SELECT zip_prefix, radians(lat) AS lat, radians(lng) AS lng FROM {{zip_locations}}
), origins AS (
    FROM (
        SELECT seller_id, min(nullif(trim(seller_zip_code_prefix, ' '), '')) AS zip_prefix
        FROM raw_sellers
        GROUP BY ALL
    ) JOIN centres USING (zip_prefix)
), homes AS (
    FROM (
        SELECT customer_id, min(nullif(trim(customer_zip_code_prefix, ' '), '')) AS zip_prefix
        FROM raw_customers
        GROUP BY ALL
    ) JOIN centres USING (zip_prefix)
), carried AS (
    SELECT price, freight_value,
           sin((homes.lat - origins.lat) / 2) ** 2
               + cos(homes.lat) * cos(origins.lat) * sin((homes.lng - origins.lng) / 2) ** 2
               AS spread,
           2 * 6371 * asin(sqrt(if(spread > 1, 1, spread))) AS km
    FROM raw_order_items
    LEFT JOIN {{unique_orders}} USING (order_id)
    LEFT JOIN origins USING (seller_id)
    LEFT JOIN homes USING (customer_id)
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS items, avg(km) AS avg_km,
       sum(ifnull(price, 0))::DECIMAL(18, 2) AS gmv,
       sum(ifnull(freight_value, 0))::DECIMAL(18, 2) AS freight,
       freight::DOUBLE / nullif(gmv, 0) AS freight_ratio
FROM carried
GROUP BY band_km
