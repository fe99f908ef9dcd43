WITH opening AS (SELECT invoice_id, person_id, status, amount FROM invoice_target),
reloaded AS (SELECT invoice_id, person_id, status, amount FROM invoice_reload WHERE _deleted IS NOT TRUE)
SELECT *, TIMESTAMP '2024-01-01' AS __START_AT, NULL::TIMESTAMP AS __END_AT FROM (FROM opening INTERSECT FROM reloaded)
UNION ALL
SELECT *, TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-02' FROM (FROM opening EXCEPT FROM reloaded)
UNION ALL
SELECT *, TIMESTAMP '2024-07-02', NULL FROM (FROM reloaded EXCEPT FROM opening)
