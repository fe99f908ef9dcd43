WITH written AS (
    SELECT s.invoice_id, s.person_id, t.surname, s.status, s.amount, s.updated_at, t.review_mark,
        if(t.invoice_id IS NULL, 'inserted', 'updated') AS outcome
    FROM invoice_reload s LEFT JOIN invoice_target t ON s.invoice_id = t.invoice_id
    WHERE NOT s._deleted AND (t.invoice_id IS NULL OR s.updated_at > t.updated_at)
)
SELECT * FROM written
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM invoice_target ANTI JOIN written USING (invoice_id)
