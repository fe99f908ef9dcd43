WITH sighting AS (
    SELECT person_id, _commit_timestamp, 'ledger_dbo.person' AS origin FROM person_feed
    UNION ALL SELECT person_id, _commit_timestamp, 'ledger_dbo.invoice' FROM invoice_feed
    UNION ALL SELECT person_id, _commit_timestamp, schema_name || '.voucher' FROM voucher_feed
)
SELECT person_id, min(_commit_timestamp) AS first_seen,
    first(origin ORDER BY _commit_timestamp, origin) AS record_source, count(DISTINCT origin) AS source_count
FROM sighting
WHERE person_id IS NOT NULL
GROUP BY person_id
