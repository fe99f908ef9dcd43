WITH numbered AS (
    SELECT unit_guid, row_number() OVER (ORDER BY min(_commit_timestamp), unit_guid) AS unit_key
    FROM unit_feed GROUP BY unit_guid
)
SELECT invoice_id, unit_key, amount FROM invoice LEFT JOIN numbered USING (unit_guid)
