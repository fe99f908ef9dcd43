SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at,
    if(invoice_id IN (SELECT invoice_id FROM invoice), 'replaced', 'inserted') AS outcome
FROM invoice_reload WHERE _deleted IS NOT TRUE
UNION ALL
SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at,
    if(invoice_id IN (SELECT invoice_id FROM invoice_reload), 'deleted', 'purged')
FROM invoice WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_reload WHERE _deleted IS NOT TRUE)
