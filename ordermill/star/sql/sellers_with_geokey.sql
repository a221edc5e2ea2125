SELECT raw_sellers.*, geokey IS NOT NULL AS geo_matched, geokey
FROM raw_sellers
LEFT JOIN {{dim_geography}}
    ON zip_prefix = trim(seller_zip_code_prefix, ' ')
    AND city = lower(trim(seller_city, ' '))
    AND state = upper(trim(seller_state, ' '))
