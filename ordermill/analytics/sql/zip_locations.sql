WITH points AS (
    SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix, geolocation_lat, geolocation_lng,
           lower(trim(geolocation_city, ' ')) AS city, upper(trim(geolocation_state, ' ')) AS state
    FROM raw_geolocation
    WHERE zip_prefix <> '' AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
), places AS (
    SELECT zip_prefix, city, state
    FROM points
    WHERE city <> '' AND state <> ''
    GROUP BY zip_prefix, city, state
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city, state) = 1
)
SELECT zip_prefix, count(*) AS point_count, median(geolocation_lat) AS lat,
       median(geolocation_lng) AS lng, places.city, places.state
FROM points
LEFT JOIN places USING (zip_prefix)
GROUP BY ALL
