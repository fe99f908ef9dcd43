SELECT invoice_id, s.person_id, t.surname, lower(trim(s.status, ' ')) AS status, s.amount, s.updated_at, t.review_mark
FROM invoice s LEFT JOIN invoice_target t USING (invoice_id)
UNION ALL BY NAME
SELECT * FROM invoice_target ANTI JOIN invoice_newest USING (invoice_id)
