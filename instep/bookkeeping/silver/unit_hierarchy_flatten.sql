WITH RECURSIVE descent AS (
    SELECT unit_guid, if(parent_guid IS NULL, 'root', 'orphan') AS chain_end, unit_guid AS top_guid, 0 AS depth,
        unit_guid AS guid_path
    FROM unit WHERE parent_guid IS NULL OR parent_guid NOT IN (SELECT unit_guid FROM unit)
    UNION ALL
    SELECT u.unit_guid, chain_end, top_guid, depth + 1, guid_path || '/' || u.unit_guid
    FROM descent d JOIN unit u ON u.parent_guid = d.unit_guid
)
SELECT unit_guid, coalesce(chain_end, 'loop') AS chain_end, top_guid, depth, guid_path
FROM unit LEFT JOIN descent USING (unit_guid)
