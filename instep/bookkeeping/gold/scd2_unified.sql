WITH counted AS (
    FROM voucher_changes QUALIFY place = max(place) OVER (PARTITION BY _source, voucher_id, _commit_timestamp)
)
SELECT _source, voucher_id, (count(*) FILTER (NOT removal) OVER in_time)::INT AS version_no, account_code, amount,
    _commit_timestamp AS __START_AT, lead(_commit_timestamp) OVER in_time AS __END_AT, __END_AT IS NULL AS is_current
FROM counted
WINDOW in_time AS (PARTITION BY _source, voucher_id ORDER BY _commit_timestamp)
QUALIFY NOT removal
