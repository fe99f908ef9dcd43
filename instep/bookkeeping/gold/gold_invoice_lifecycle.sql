WITH states AS (
    SELECT invoice_id, _commit_timestamp AS time, if(removal, NULL, lower(trim(status, ' '))) AS state, removal
    FROM invoice_changes
)
SELECT invoice_id, min(time) AS first_seen,
    min(time) FILTER (state = 'open') AS opened_at,
    min(time) FILTER (state = 'disputed') AS disputed_at,
    min(time) FILTER (state = 'paid') AS paid_at,
    min(time) FILTER (state = 'void') AS voided_at,
    min(time) FILTER (removal) AS removed_at,
    if(paid_at >= opened_at, (epoch_us(paid_at) - epoch_us(opened_at)) // 1000000, NULL) AS seconds_to_pay
FROM states GROUP BY 1
