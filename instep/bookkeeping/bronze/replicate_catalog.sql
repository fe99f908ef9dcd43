WITH fed AS (
    SELECT 'ledger_dbo' AS table_schema, 'invoice' AS table_name, (SELECT count(*) FROM invoice) AS live,
        (SELECT max(_commit_version) FROM invoice_feed) AS last_version
    UNION ALL SELECT 'ledger_dbo', 'person', (SELECT count(*) FROM person),
        (SELECT max(_commit_version) FROM person_feed)
    UNION ALL SELECT 'ledger_dbo', 'unit', (SELECT count(*) FROM unit), (SELECT max(_commit_version) FROM unit_feed)
    UNION ALL SELECT 'ledger_dbo', 'installment', (SELECT count(*) FROM installment),
        (SELECT max(_commit_version) FROM installment_feed)
    UNION ALL SELECT table_schema, table_name, (SELECT count(*) FROM voucher WHERE schema_name = table_schema),
        (SELECT max(_commit_version) FROM voucher_feed WHERE schema_name = table_schema)
    FROM table_listing WHERE table_name = 'voucher'
), keyed AS (
    SELECT DISTINCT t.schema_name AS table_schema, d.table_name, true AS has_key
    FROM schema_tags t JOIN described d ON t.tag_name = 'product' AND d.database_name = t.tag_value
    WHERE d.schema_name = 'dbo' AND d.key_role = 'PK'
)
SELECT DISTINCT table_schema AS nome_schema, table_name AS nome_table, has_key IS TRUE AS replicated,
    if(has_key, live, 0) AS qtd_bronze, if(has_key, last_version, NULL) AS last_version
FROM table_listing JOIN fed USING (table_schema, table_name) LEFT JOIN keyed USING (table_schema, table_name)
