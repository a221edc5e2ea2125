SELECT md5(to_json([zip_prefix, city, state])) AS geokey, zip_prefix, city, state,
       count(*) AS point_count
FROM (
    SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix,
           lower(trim(geolocation_city, ' ')) AS city,
           upper(trim(geolocation_state, ' ')) AS state
    FROM raw_geolocation
)
WHERE zip_prefix <> '' AND city <> '' AND state <> ''
GROUP BY zip_prefix, city, state
