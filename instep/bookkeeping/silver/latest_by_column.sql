SELECT invoice_id, person_id, status, amount, updated_at, _commit_version, _change_type AS _operation
FROM invoice_changes
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC NULLS LAST, place DESC) = 1
