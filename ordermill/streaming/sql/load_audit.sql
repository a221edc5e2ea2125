SELECT entity, file_name, count(*) AS records,
       count(*) FILTER (status = 'header') AS header_records,
       count(*) FILTER (status = 'ok') AS ok_records,
       count(*) FILTER (status = 'malformed') AS malformed_records,
       count(*) FILTER (status = 'bad_value') AS bad_value_records
FROM {{classified_records}}
GROUP BY entity, file_name
