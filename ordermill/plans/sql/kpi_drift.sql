SELECT table_name, date_key,
       count(*) FILTER (stale.measures IS NULL) AS missing_rows,
       count(*) FILTER (fresh.measures IS NULL) AS surplus_rows,
       count(*) - missing_rows - surplus_rows AS changed_rows
FROM {{kpi_rows}} AS stale
FULL JOIN {{kpi_rows typed_orders=merged_orders}} AS fresh USING (table_name, date_key, seller_id)
WHERE [round(value, 8) FOR value IN stale.measures]
    IS DISTINCT FROM [round(value, 8) FOR value IN fresh.measures]
GROUP BY table_name, date_key
