WITH counted AS (
    SELECT *, if(removal OR updated_at IS NULL, _commit_timestamp, updated_at) AS effective FROM invoice_changes
    QUALIFY place = max(place) OVER (PARTITION BY invoice_id, effective)
)
SELECT invoice_id, person_id, status, amount, effective AS __START_AT,
    lead(effective) OVER (PARTITION BY invoice_id ORDER BY effective) AS __END_AT
FROM counted
QUALIFY NOT removal
