SELECT nome_schema, nome_table, qtd_raw, qtd_bronze, catalog_name AS nome_catalog, data
FROM (VALUES (TIMESTAMP '2024-04-01'), (TIMESTAMP '2024-07-01')) collections(data)
JOIN audit_reports ON written_at < data
WHERE catalog_name IN ('area_1', 'area_2', 'area_3')
QUALIFY written_at = max(written_at) OVER (PARTITION BY data, catalog_name, report_name)
