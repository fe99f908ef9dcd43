SELECT schema_name, voucher_id, count(*) FILTER (_change_type = 'insert') AS inserts,
    count(*) FILTER (_change_type = 'update_postimage') AS updates,
    count(*) FILTER (_change_type = 'delete') AS deletes,
    max(_commit_timestamp) AS last_commit
FROM voucher_feed
WHERE _change_type IN ('insert', 'update_postimage', 'delete')
GROUP BY ALL
