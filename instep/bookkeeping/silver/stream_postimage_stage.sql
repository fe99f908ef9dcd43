SELECT invoice_id, person_id, unit_guid, _commit_version, _change_type AS _operation
FROM invoice_newest
