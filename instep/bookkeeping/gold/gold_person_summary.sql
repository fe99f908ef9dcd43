SELECT p.person_id, p.surname, billed.*, booked.*
FROM person p,
LATERAL (
    SELECT count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS invoice_total,
        max(issued_at) AS last_issued_at
    FROM invoice WHERE person_id = p.person_id
) billed,
LATERAL (
    SELECT count(*) AS vouchers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS voucher_total,
        count(DISTINCT schema_name) AS tenants
    FROM voucher WHERE person_id = p.person_id
) booked
