WITH RECURSIVE doomed AS (
    SELECT unit_guid, unit_guid AS removed_ancestor, 0 AS distance FROM unit_newest WHERE removal
    UNION ALL
    SELECT u.unit_guid, removed_ancestor, distance + 1 FROM doomed d JOIN unit u ON u.parent_guid = d.unit_guid
)
SELECT unit_guid, removed_ancestor IS NOT NULL AS cascaded, removed_ancestor, distance
FROM unit LEFT JOIN doomed USING (unit_guid)
