WITH image AS (
    SELECT 'invoice' AS feed_name, * FROM invoice_feed
    UNION ALL BY NAME SELECT 'person' AS feed_name, * FROM person_feed
)
SELECT feed_name, strftime(_commit_timestamp, '%Y-%m') AS commit_month,
    list_sort(list(floor((epoch_us(_commit_timestamp) - epoch_us(updated_at)) / 1e6)::BIGINT)) AS lags
FROM image
WHERE _change_type IN ('insert', 'update_postimage') AND _commit_version >= 1 AND updated_at IS NOT NULL
GROUP BY ALL
