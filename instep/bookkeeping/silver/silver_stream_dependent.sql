WITH dropped AS (SELECT person_id FROM person_newest WHERE removal OR NOT is_active)
SELECT 'target' AS place, t.invoice_id, t.person_id, t.amount, if(s.person_id IS NULL, t.surname, s.surname) AS surname
FROM (FROM invoice_target ANTI JOIN dropped USING (person_id)) t LEFT JOIN person_newest s ON s.person_id = t.person_id
UNION ALL
SELECT 'stage', invoice_id, person_id, amount, NULL FROM invoice_newest ANTI JOIN dropped USING (person_id)
