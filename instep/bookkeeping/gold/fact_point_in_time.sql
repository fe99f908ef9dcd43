WITH p AS (
    SELECT *, lead(_commit_timestamp, 1, TIMESTAMP 'infinity') OVER (PARTITION BY person_id ORDER BY place) AS ends
    FROM person_changes
    QUALIFY NOT removal
)
SELECT i.invoice_id, i.person_id, i.issued_at, i.amount, p._commit_timestamp AS version_start, p.surname,
    p.unit_guid AS person_unit_guid
FROM invoice i LEFT JOIN p ON p.person_id = i.person_id AND p._commit_timestamp <= i.issued_at AND i.issued_at < p.ends
