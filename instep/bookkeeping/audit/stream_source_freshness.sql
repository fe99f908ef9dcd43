WITH timed AS (
    SELECT *, epoch_us(_commit_timestamp) AS tick,
        tick - lag(tick) OVER (PARTITION BY schema_name ORDER BY tick) AS pause, max(tick) OVER () AS last_tick
    FROM voucher_feed
)
SELECT schema_name, count(DISTINCT _commit_version) AS commits, max(_commit_version) AS last_version,
    max(_commit_timestamp) AS last_commit, max(nullif(pause, 0)) // 1000000 AS longest_gap_seconds,
    min(last_tick - tick) // 1000000 AS behind_seconds, behind_seconds > 86400 AS stale
FROM timed
GROUP BY schema_name
