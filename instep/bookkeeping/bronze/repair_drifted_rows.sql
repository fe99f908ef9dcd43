WITH wanted AS (
    SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at
    FROM invoice_reload WHERE _deleted IS NOT TRUE
), replicated AS (
    SELECT invoice_id, person_id, unit_guid, status, amount, issued_at, note, channel, updated_at FROM invoice
)
SELECT *, if(invoice_id IN (SELECT invoice_id FROM replicated), 'update_postimage', 'insert') AS _change_type
FROM (FROM wanted EXCEPT FROM replicated)
UNION ALL
SELECT *, 'delete' FROM replicated ANTI JOIN wanted USING (invoice_id)
