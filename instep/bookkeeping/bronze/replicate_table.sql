SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at, _operation
FROM invoice
