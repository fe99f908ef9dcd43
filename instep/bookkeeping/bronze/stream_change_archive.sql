SELECT _source, voucher_id, _commit_version, _change_type AS change_type, _commit_timestamp, _operation,
    person_id, account_code, amount
FROM voucher_changes
