SELECT database_name, schema_name, table_name, column_name, key_role, column_type, referenced_table
FROM described
WHERE key_role <> 'other'
