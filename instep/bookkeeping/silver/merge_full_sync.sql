WITH source AS (FROM invoice_reload WHERE NOT _deleted)
SELECT invoice_id, s.person_id, t.surname, s.status, s.amount, s.updated_at, t.review_mark
FROM source s LEFT JOIN invoice_target t USING (invoice_id)
WHERE t.review_mark IS DISTINCT FROM 'hold'
UNION ALL BY NAME
SELECT * FROM invoice_target SEMI JOIN source USING (invoice_id) WHERE review_mark = 'hold'
