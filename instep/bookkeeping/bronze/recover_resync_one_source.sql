SELECT _source, voucher_id, person_id, account_code, amount, booked_on, memo, _operation
FROM voucher WHERE schema_name <> 'alder_dbo'
UNION ALL
SELECT 'raw.alder_dbo', voucher_id, person_id, account_code, amount, booked_on, memo, 'I'
FROM voucher_reload WHERE schema_name = 'alder_dbo' AND _deleted IS NOT TRUE
