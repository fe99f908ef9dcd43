WITH invoices AS (
    SELECT *, _commit_timestamp >= '2024-04-01' AS late FROM invoice_changes
    QUALIFY place = max(place) OVER (PARTITION BY invoice_id, late)
), persons AS (
    SELECT *, _commit_timestamp >= '2024-04-01' AS late FROM person_changes
    QUALIFY place = max(place) OVER (PARTITION BY person_id, late)
), units AS (
    SELECT *, _commit_timestamp >= '2024-04-01' AS late FROM unit_changes
    QUALIFY place = max(place) OVER (PARTITION BY unit_guid, late) AND NOT removal
), staged AS (
    -- The changes that no removal of their person, in their run or a later one, takes away.
    SELECT i.*, early.person_id IS NOT NULL AND NOT i.late AS merged_early
    FROM invoices i LEFT JOIN persons early ON early.person_id = i.person_id AND NOT early.late
    WHERE NOT EXISTS (FROM persons p WHERE p.person_id = i.person_id AND p.removal AND p.late >= i.late)
), pending AS (
    SELECT s.*, s.removal OR p.person_id IS NOT NULL AS leaves FROM staged s LEFT JOIN person p USING (person_id)
    WHERE late OR NOT (s.removal OR merged_early OR invoice_id IN (SELECT invoice_id FROM invoices WHERE late))
), merged AS (
    SELECT s.invoice_id, s.person_id, s.unit_guid, s.amount, u.title
    FROM staged s LEFT JOIN (FROM units QUALIFY late = max(late) OVER (PARTITION BY unit_guid)) u USING (unit_guid)
    WHERE merged_early AND NOT s.removal AND s.invoice_id NOT IN (SELECT invoice_id FROM pending WHERE leaves)
    UNION ALL
    SELECT s.invoice_id, s.person_id, s.unit_guid, s.amount, u.title
    FROM pending s LEFT JOIN unit u USING (unit_guid) WHERE leaves AND NOT s.removal
)
SELECT 'target' AS place, invoice_id, person_id, m.unit_guid, amount, surname, title AS unit_title
FROM merged m JOIN person USING (person_id)
UNION ALL
SELECT 'stage', invoice_id, person_id, unit_guid, amount, NULL, NULL FROM pending WHERE NOT leaves
