WITH edit AS (
    SELECT * FROM invoice_changes WHERE _commit_version >= 1
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC NULLS LAST, place DESC) = 1
), applied AS (
    SELECT s.*, t.review_mark FROM edit s LEFT JOIN invoice_target t ON s.invoice_id = t.invoice_id
    WHERE t.review_mark IS DISTINCT FROM 'hold' AND (s.removal OR t.updated_at IS NULL OR s.updated_at >= t.updated_at)
)
SELECT a.invoice_id, a.person_id, p.surname, lower(trim(a.status, ' ')) AS status, a.amount, a.updated_at, a.review_mark
FROM applied a LEFT JOIN person p ON p.person_id = a.person_id
WHERE NOT a.removal
UNION ALL BY NAME
SELECT * FROM invoice_target ANTI JOIN applied USING (invoice_id)
