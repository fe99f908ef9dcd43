SELECT invoice_id, n.removal AS is_deleted, n._commit_version, i.person_id, i.status, i.amount
FROM invoice_newest n LEFT JOIN invoice i USING (invoice_id)
