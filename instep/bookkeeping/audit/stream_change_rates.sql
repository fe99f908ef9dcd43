WITH counted AS (
    SELECT schema_name, removal, _change_type,
        time_bucket(INTERVAL 6 HOUR, _commit_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM voucher_changes
)
SELECT schema_name, window_start, count(*) FILTER (_change_type = 'insert' AND NOT removal) AS inserts,
    count(*) FILTER (_change_type = 'update_postimage' AND NOT removal) AS updates,
    count(*) FILTER (removal) AS removals
FROM counted
GROUP BY ALL
