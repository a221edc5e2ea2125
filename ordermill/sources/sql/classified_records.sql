WITH split AS (
    SELECT *,
           CASE WHEN entity IN ('order_items', 'order_reviews')
                AND regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){7}')
           THEN list_transform(
               regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           ) END AS fields
    FROM raw_csv_records
)
SELECT *,
       CASE
           WHEN record_no = 1 THEN 'header'
           WHEN fields IS NULL THEN 'malformed'
           WHEN entity = 'order_reviews' THEN 'ok'
           WHEN fields[1] IS NOT NULL AND regexp_full_match(fields[2], '\d{1,9}')
               AND regexp_full_match(ifnull(fields[6], '0'), '-?\d{1,16}(\.\d\d?)?')
               AND regexp_full_match(ifnull(fields[7], '0'), '-?\d{1,16}(\.\d\d?)?') THEN 'ok'
           ELSE 'bad_value'
       END AS status
FROM split
