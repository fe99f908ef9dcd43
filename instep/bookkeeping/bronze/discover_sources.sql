SELECT tag_value AS product, table_name, table_schema, 'raw.' || table_schema AS _source,
    row_number() OVER (PARTITION BY tag_value, table_name ORDER BY table_schema)::INT AS source_no,
    count(*) OVER (PARTITION BY tag_value, table_name)::INT AS source_count
FROM (SELECT DISTINCT * FROM table_listing) JOIN (SELECT DISTINCT * FROM schema_tags) ON table_schema = schema_name
WHERE tag_name = 'product' AND tag_value IS NOT NULL
