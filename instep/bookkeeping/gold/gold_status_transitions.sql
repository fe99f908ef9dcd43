WITH stay AS (
    SELECT invoice_id, place, _commit_timestamp AS began,
        if(removal, 'deleted', coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown')) AS state
    FROM invoice_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY invoice_id ORDER BY place)
), move AS (
    SELECT invoice_id, state AS from_state, lead(state) OVER in_order AS to_state,
        epoch_us(lead(began) OVER in_order) - epoch_us(began) AS microseconds
    FROM stay
    WINDOW in_order AS (PARTITION BY invoice_id ORDER BY place)
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT invoice_id) AS invoices,
    sum(microseconds) / 1e6 / count(*) / 3600 AS mean_hours
FROM move
WHERE to_state IS NOT NULL
GROUP BY ALL
