WITH raw AS (
    SELECT 'invoice' AS table_name, _change_type, _deleted::INT AS flag FROM invoice_newest
    UNION ALL SELECT 'person', _change_type, _deleted::INT FROM person_newest
    UNION ALL SELECT 'unit', _change_type, _deleted::INT FROM unit_newest
    UNION ALL SELECT 'installment', _change_type, _deleted::INT FROM installment_newest
), replicated AS (
    FROM raw WHERE _change_type <> 'delete' AND table_name IN (
        SELECT table_name FROM described WHERE database_name = 'ledger' AND schema_name = 'dbo' AND key_role = 'PK'
    )
), listed AS (
    SELECT DISTINCT table_schema, table_name FROM table_listing
    WHERE table_schema = 'ledger_dbo' AND table_name NOT IN ('connector_audit', 'connector_log')
)
SELECT table_schema AS nome_schema, table_name AS nome_table, count(*) FILTER (flag = 0) AS qtd_raw,
    count(_change_type) FILTER (flag IS DISTINCT FROM 1) AS qtd_bronze, 'ledger' AS nome_catalog
FROM listed LEFT JOIN replicated USING (table_name)
GROUP BY ALL
UNION ALL
SELECT s.schema_name, 'voucher',
    (SELECT count(*) FROM voucher_reload WHERE schema_name = s.schema_name AND NOT _deleted),
    (SELECT count(*) FROM voucher WHERE schema_name = s.schema_name), 'books'
FROM voucher_sources s
