WITH commits AS (
    SELECT schema_name, _commit_version AS version, min(_commit_timestamp) AS committed FROM voucher_feed GROUP BY 1, 2
)
SELECT schema_name, earlier.version + 1 AS first_missing, later.version - 1 AS last_missing,
    earlier.committed AS missing_after, later.committed AS missing_before
FROM commits earlier
ASOF JOIN (SELECT schema_name AS tenant, version, committed FROM commits) later
    ON schema_name = tenant AND earlier.version < later.version
WHERE later.version > earlier.version + 1
