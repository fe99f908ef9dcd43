WITH calendar AS (
    SELECT unnest(generate_series(min(_commit_timestamp)::DATE, max(_commit_timestamp)::DATE, INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM invoice_feed
), held AS (
    SELECT coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status, amount,
        _commit_timestamp::DATE AS since,
        lead(_commit_timestamp::DATE, 1, DATE 'infinity') OVER (PARTITION BY invoice_id ORDER BY place) AS until
    FROM invoice_changes
    QUALIFY NOT removal
)
SELECT snapshot_date, status, count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM calendar JOIN held ON since <= snapshot_date AND snapshot_date < until
GROUP BY ALL
