SELECT _source, voucher_id, person_id, amount,
    if(_commit_timestamp < '2024-04-01' AND schema_name <> 'birch_dbo', 1, 2) AS run_no
FROM voucher_changes
WHERE schema_name <> 'hazel_dbo' OR _commit_timestamp < '2024-04-01'
QUALIFY place = max(place) OVER (PARTITION BY _source, voucher_id) AND NOT removal
