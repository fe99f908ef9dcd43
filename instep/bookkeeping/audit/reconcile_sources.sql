SELECT s.schema_name AS nome_schema, 'voucher' AS nome_table,
    (SELECT count(*) FROM voucher_reload WHERE schema_name = s.schema_name AND NOT _deleted) AS qtd_raw,
    (SELECT count(*) FROM voucher WHERE schema_name = s.schema_name) AS qtd_bronze,
    (SELECT count(*) FROM voucher_reload WHERE schema_name = s.schema_name AND NOT _deleted)
        - (SELECT count(*) FROM voucher WHERE schema_name = s.schema_name) AS difference
FROM voucher_sources s
