WITH keyed AS (
    SELECT database_name, table_name,
        string_agg(column_name, ',' ORDER BY column_name) FILTER (key_role = 'PK') AS key_columns
    FROM described WHERE schema_name = 'dbo' GROUP BY ALL
)
SELECT l.table_schema, l.table_name,
    row_number() OVER (PARTITION BY l.table_schema ORDER BY l.table_name)::INT AS run_order,
    t.tag_value AS product, k.key_columns,
    CASE
        WHEN t.tag_value IS NULL THEN 'untagged'
        WHEN k.table_name IS NULL THEN 'undescribed'
        WHEN k.key_columns IS NULL THEN 'no_key'
        ELSE 'ready'
    END AS readiness
FROM (SELECT DISTINCT * FROM table_listing) l
LEFT JOIN (SELECT DISTINCT * FROM schema_tags) t ON t.schema_name = l.table_schema AND t.tag_name = 'product'
LEFT JOIN keyed k ON k.database_name = t.tag_value AND k.table_name = l.table_name
WHERE l.table_name NOT IN ('connector_audit', 'connector_log')
