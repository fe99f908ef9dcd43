SELECT _source, voucher_id, person_id, account_code AS account, amount::DECIMAL(20, 4) AS amount,
    booked_on::TIMESTAMP AS booked_at, _commit_version, if(removal, 'delete', _change_type) AS _operation
FROM voucher_newest
