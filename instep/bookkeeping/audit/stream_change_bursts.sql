WITH marked AS (
    SELECT invoice_id, place, _commit_timestamp,
        _commit_timestamp > lag(_commit_timestamp) OVER (PARTITION BY invoice_id ORDER BY place) + INTERVAL 1 HOUR
            AS opens
    FROM invoice_changes
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY invoice_id ORDER BY place) AS burst FROM marked
)
SELECT invoice_id, min(_commit_timestamp) AS first_commit, max(_commit_timestamp) AS last_commit, count(*) AS changes
FROM numbered
GROUP BY invoice_id, burst
HAVING changes > 1
