SELECT raw_customers.*, geokey IS NOT NULL AS geo_matched, geokey
FROM raw_customers
LEFT JOIN {{dim_geography}}
    ON zip_prefix = trim(customer_zip_code_prefix, ' ')
    AND city = lower(trim(customer_city, ' '))
    AND state = upper(trim(customer_state, ' '))
