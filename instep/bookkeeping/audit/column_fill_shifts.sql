WITH cells AS (
    SELECT date_trunc('week', _commit_timestamp)::DATE AS week_start,
        unnest(['status', 'amount', 'person_id', 'unit_guid', 'issued_at', 'note', 'channel', 'updated_at'])
            AS column_name,
        unnest([status, amount::VARCHAR, person_id::VARCHAR, unit_guid, issued_at::VARCHAR, note, channel,
            updated_at::VARCHAR]) AS value
    FROM invoice_feed WHERE _change_type IN ('insert', 'update_postimage')
), weeks AS (
    SELECT column_name, week_start, count(*) AS written, count(value) AS filled FROM cells GROUP BY ALL
)
SELECT *, coalesce(
    abs(filled / written - lag(filled / written) OVER (PARTITION BY column_name ORDER BY week_start)) > 0.5, false
) AS shifted
FROM weeks
