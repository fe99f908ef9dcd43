SELECT column_name, count(*) AS table_rows, count(*) - count(content) AS null_rows,
    count(DISTINCT content) AS distinct_values
FROM (SELECT COLUMNS(* EXCLUDE (_deleted, _synced))::VARCHAR FROM invoice_reload)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
