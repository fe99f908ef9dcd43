WITH source AS (
    FROM invoice_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY _commit_timestamp = max(_commit_timestamp) OVER (PARTITION BY invoice_id)
)
SELECT invoice_id, count(*) AS source_rows, count(DISTINCT (_commit_version, _change_type)) AS distinct_changes,
    distinct_changes > 1 AS conflicting
FROM invoice_target JOIN source USING (invoice_id)
GROUP BY invoice_id
HAVING source_rows > 1
