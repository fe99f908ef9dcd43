WITH need AS (
    SELECT invoice_id, person_id, min(_commit_timestamp) AS made_at
    FROM invoice_changes WHERE _change_type <> 'delete' AND person_id IS NOT NULL GROUP BY ALL
), arrival AS (
    SELECT person_id, min(_commit_timestamp) AS arrived_at
    FROM person_changes WHERE _change_type <> 'delete' GROUP BY ALL
)
SELECT person_id, count(*) AS waiting_invoices, min(made_at) AS first_needed, arrived_at,
    (epoch_us(arrived_at) - epoch_us(first_needed)) // 1000000 AS wait_seconds
FROM need LEFT JOIN arrival USING (person_id)
WHERE arrived_at IS NULL OR arrived_at > made_at
GROUP BY person_id, arrived_at
