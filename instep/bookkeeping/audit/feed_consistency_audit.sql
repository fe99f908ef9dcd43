WITH preimage AS (
    SELECT DISTINCT invoice_id, _commit_version, struct_pack(status, amount, person_id) AS shown
    FROM invoice_feed WHERE _change_type = 'update_preimage'
), step AS (
    SELECT invoice_id, _commit_version, _change_type AS kind, shown,
        lag(_change_type, 1, 'delete') OVER in_order <> 'delete' AS had_row,
        lag(struct_pack(status, amount, person_id)) OVER in_order AS left_behind
    FROM invoice_changes LEFT JOIN preimage USING (invoice_id, _commit_version)
    WINDOW in_order AS (PARTITION BY invoice_id ORDER BY place)
)
SELECT invoice_id, _commit_version, 'no_preimage' AS finding FROM step WHERE kind = 'update_postimage' AND shown IS NULL
UNION SELECT invoice_id, _commit_version, 'no_postimage'
    FROM preimage ANTI JOIN (FROM step WHERE kind = 'update_postimage') USING (invoice_id, _commit_version)
UNION SELECT invoice_id, _commit_version, 'row_absent' FROM step WHERE kind <> 'insert' AND NOT had_row
UNION SELECT invoice_id, _commit_version, 'row_present' FROM step WHERE kind = 'insert' AND had_row
UNION SELECT invoice_id, _commit_version, 'stale_preimage'
    FROM step WHERE kind = 'update_postimage' AND had_row AND shown IS NOT NULL AND shown IS DISTINCT FROM left_behind
