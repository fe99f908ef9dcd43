SELECT invoice_id, person_id, unit_guid FROM invoice_feed WHERE _change_type = 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _commit_timestamp, _commit_version) = 1
EXCEPT
SELECT invoice_id, person_id, unit_guid FROM invoice_newest
