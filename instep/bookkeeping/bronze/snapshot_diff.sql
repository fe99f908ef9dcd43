WITH earlier AS (SELECT invoice_id, person_id, status, amount FROM invoice_target),
    later AS (SELECT invoice_id, person_id, status, amount FROM invoice_reload WHERE _deleted IS NOT TRUE)
SELECT *, if(invoice_id IN (SELECT invoice_id FROM later), 'update_preimage', 'delete') AS _change_type
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, if(invoice_id IN (SELECT invoice_id FROM earlier), 'update_postimage', 'insert')
FROM (FROM later EXCEPT FROM earlier)
