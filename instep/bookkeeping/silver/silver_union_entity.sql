SELECT 'invoice' AS document_type, 'raw.ledger_dbo' AS _source, invoice_id AS document_id, person_id, amount,
    issued_at::DATE AS document_date, note AS remark, NULL AS account_code
FROM invoice
UNION ALL
SELECT 'voucher', _source, voucher_id, person_id, amount, booked_on, memo, account_code FROM voucher
