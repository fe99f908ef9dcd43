WITH RECURSIVE known AS (
    SELECT DISTINCT database_name, schema_name, table_name FROM data_dictionary
), link AS (
    SELECT DISTINCT database_name, schema_name, d.table_name, k.table_name AS parent
    FROM data_dictionary d JOIN known k USING (database_name, schema_name)
    WHERE k.table_name = trim(d.fk_ref, ' ') AND k.table_name <> d.table_name
), ancestor AS (
    SELECT * FROM link
    UNION
    SELECT database_name, schema_name, a.table_name, l.parent
    FROM ancestor a JOIN link l USING (database_name, schema_name) WHERE l.table_name = a.parent
), blocked AS (
    SELECT database_name, schema_name, table_name
    FROM ancestor SEMI JOIN (FROM ancestor WHERE table_name = parent) USING (database_name, schema_name, parent)
), open_link AS (
    SELECT * FROM link ANTI JOIN blocked USING (database_name, schema_name, table_name)
), chain AS (
    SELECT *, 0 AS steps FROM known ANTI JOIN link USING (database_name, schema_name, table_name)
    UNION
    SELECT database_name, schema_name, l.table_name, steps + 1
    FROM chain c JOIN open_link l USING (database_name, schema_name) WHERE l.parent = c.table_name
)
SELECT database_name, schema_name, table_name, count(DISTINCT parent)::INT AS parents, max(steps) AS load_level
FROM known
LEFT JOIN link USING (database_name, schema_name, table_name)
LEFT JOIN chain USING (database_name, schema_name, table_name)
GROUP BY ALL
