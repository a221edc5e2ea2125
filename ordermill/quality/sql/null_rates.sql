SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(*) FILTER (is_unreadable AND trim(text, ' ') <> '') AS unreadable_count,
       (null_count + blank_count + unreadable_count) / row_count AS missing_rate
FROM {{export_cells}}
GROUP BY table_name, column_name
