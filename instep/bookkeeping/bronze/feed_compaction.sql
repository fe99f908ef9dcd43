(
    SELECT * FROM invoice_feed WHERE _commit_timestamp < '2024-05-01' AND _change_type <> 'update_preimage'
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id ORDER BY _commit_timestamp DESC, _commit_version DESC, _change_type DESC
    ) = 1
)
UNION ALL
SELECT * FROM invoice_feed WHERE _commit_timestamp >= '2024-05-01'
