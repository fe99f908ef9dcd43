WITH keyed AS (
    SELECT database_name, schema_name, table_name, count(*) AS key_width, min(column_name) AS key_name,
        bool_or(is_integer) AS integer_key
    FROM described WHERE key_role = 'PK' GROUP BY ALL
), laid_out AS (
    SELECT database_name, schema_name, table_name, column_name, key_role, column_no
    FROM described SEMI JOIN keyed USING (database_name, schema_name, table_name)
    UNION ALL
    SELECT database_name, schema_name, table_name, key_name || '_cloud', 'surrogate', NULL
    FROM keyed WHERE key_width = 1 AND NOT integer_key
)
SELECT database_name, schema_name, table_name,
    row_number() OVER (
        PARTITION BY database_name, schema_name, table_name
        ORDER BY list_position(['surrogate', 'PK', 'FK', 'other'], key_role), column_no NULLS LAST, column_name
    )::INT AS column_position,
    column_name, key_role
FROM laid_out
