WITH counted AS (
    SELECT schema_name, _commit_timestamp::DATE AS commit_date, count(*) AS changes
    FROM voucher_changes WHERE _commit_version >= 1 GROUP BY ALL
), calendar AS (
    SELECT schema_name, unnest(generate_series(min(commit_date), max(commit_date), INTERVAL 1 DAY))::DATE AS commit_date
    FROM counted GROUP BY schema_name
)
SELECT schema_name, commit_date, coalesce(changes, 0) AS changes
FROM calendar LEFT JOIN counted USING (schema_name, commit_date)
