WITH source AS (FROM invoice_reload WHERE _deleted IS NOT TRUE)
SELECT invoice_id, s.person_id, t.surname, s.status, s.amount, s.updated_at, t.review_mark,
    s.unit_guid, s.issued_at, s.note, s.channel
FROM source s LEFT JOIN invoice_target t USING (invoice_id)
UNION ALL BY NAME
SELECT * FROM invoice_target ANTI JOIN source USING (invoice_id)
