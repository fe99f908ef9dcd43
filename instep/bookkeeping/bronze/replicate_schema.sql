WITH raw AS (
    SELECT 'invoice' AS table_name, _change_type, _deleted::INT AS flag FROM invoice_newest
    UNION ALL SELECT 'person', _change_type, _deleted::INT FROM person_newest
    UNION ALL SELECT 'unit', _change_type, _deleted::INT FROM unit_newest
    UNION ALL SELECT 'installment', _change_type, _deleted::INT FROM installment_newest
), taken AS (
    SELECT DISTINCT table_schema, table_name,
        table_name IN ('invoice', 'person', 'unit', 'installment') AND table_name IN (
            SELECT table_name FROM described WHERE database_name = 'ledger' AND schema_name = 'dbo' AND key_role = 'PK'
        ) AS replicated
    FROM table_listing
    WHERE table_schema = 'ledger_dbo' AND table_name NOT IN ('connector_audit', 'connector_log')
)
SELECT table_schema AS nome_schema, taken.table_name AS nome_table,
    count(*) FILTER (flag = 0) AS qtd_raw,
    count(_change_type) FILTER (flag IS DISTINCT FROM 1) AS qtd_bronze,
    replicated
FROM taken LEFT JOIN raw ON raw.table_name = taken.table_name AND replicated AND _change_type <> 'delete'
GROUP BY ALL
