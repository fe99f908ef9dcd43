WITH early_person AS (
    FROM person_changes WHERE _commit_timestamp < '2024-04-01'
    QUALIFY place = max(place) OVER (PARTITION BY person_id) AND NOT removal
), staged AS (
    SELECT *, if(_commit_timestamp < '2024-04-01', 1, 2) AS staged_in FROM invoice_changes
    QUALIFY place = max(place) OVER (PARTITION BY invoice_id, staged_in)
), tried AS (
    SELECT s.invoice_id, s.person_id, s.amount, s.removal, s.staged_in,
        s.staged_in = max(s.staged_in) OVER (PARTITION BY s.invoice_id) AS is_last,
        CASE
            WHEN s.staged_in = 1 AND (s.removal OR e.person_id IS NOT NULL) THEN 1
            WHEN is_last AND (s.removal OR p.person_id IS NOT NULL) THEN 2
        END AS resolved_in,
        if(resolved_in = 1, e.surname, p.surname) AS surname
    FROM staged s LEFT JOIN early_person e ON e.person_id = s.person_id LEFT JOIN person p ON p.person_id = s.person_id
)
SELECT 'target' AS place, invoice_id, person_id, amount, surname, resolved_in AS run_no
FROM tried QUALIFY resolved_in = max(resolved_in) OVER (PARTITION BY invoice_id) AND NOT removal
UNION ALL
SELECT 'stage', invoice_id, person_id, amount, NULL, staged_in FROM tried WHERE is_last AND resolved_in IS NULL
