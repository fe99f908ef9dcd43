SELECT _source, voucher_id, person_id, account_code, amount, booked_on, memo, _operation
FROM voucher JOIN voucher_sources USING (schema_name)
