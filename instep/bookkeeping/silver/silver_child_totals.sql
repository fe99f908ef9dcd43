SELECT i.invoice_id, i.person_id, i.amount, count(c.installment_no) AS installments,
    coalesce(sum(c.amount), 0)::DECIMAL(28, 2) AS scheduled,
    coalesce(sum(c.amount) FILTER (c.paid_on IS NULL), 0)::DECIMAL(28, 2) AS unpaid,
    min(c.due_on) FILTER (c.paid_on IS NULL) AS next_due
FROM invoice i LEFT JOIN installment c ON c.invoice_id = i.invoice_id
GROUP BY ALL
