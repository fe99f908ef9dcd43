SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at, _operation
FROM invoice ANTI JOIN invoice_reload USING (invoice_id)
UNION ALL
SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at, 'I'
FROM invoice_reload WHERE _deleted IS NOT TRUE
