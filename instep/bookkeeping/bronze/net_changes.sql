WITH state AS (
    SELECT side, invoice_id, status, amount
    FROM (VALUES ('old', TIMESTAMP '2024-03-01'), ('new', TIMESTAMP '2024-06-01')) cuts(side, cut)
    JOIN invoice_changes ON _commit_timestamp < cut
    QUALIFY place = max(place) OVER (PARTITION BY side, invoice_id) AND NOT removal
)
SELECT invoice_id, CASE WHEN o.side IS NULL THEN 'insert' WHEN n.side IS NULL THEN 'delete' ELSE 'update' END
    AS net_change,
    o.status AS old_status, o.amount AS old_amount, n.status AS new_status, n.amount AS new_amount
FROM (FROM state WHERE side = 'old') o FULL JOIN (FROM state WHERE side = 'new') n USING (invoice_id)
WHERE o.side IS NULL OR n.side IS NULL OR o.status IS DISTINCT FROM n.status OR o.amount IS DISTINCT FROM n.amount
