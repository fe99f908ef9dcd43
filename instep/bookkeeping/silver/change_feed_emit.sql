SELECT invoice_id, t.person_id, t.status, t.amount, t.review_mark,
    if(s.removal, 'delete', 'update_preimage') AS _change_type, 1::BIGINT AS _commit_version
FROM invoice_target t JOIN invoice_newest s USING (invoice_id)
UNION ALL
SELECT s.invoice_id, s.person_id, s.status, s.amount, t.review_mark,
    if(t.invoice_id IS NULL, 'insert', 'update_postimage'), 1
FROM invoice s LEFT JOIN invoice_target t ON s.invoice_id = t.invoice_id
