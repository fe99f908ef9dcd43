SELECT c.invoice_id, c.installment_no, c.amount, i.person_id, p.surname,
    CASE
        WHEN c.invoice_id NOT IN (SELECT invoice_id FROM invoice_feed) THEN 'invoice_late'
        WHEN i.invoice_id IS NULL THEN 'invoice_deleted'
        WHEN i.person_id IS NULL THEN 'no_person'
        WHEN i.person_id NOT IN (SELECT person_id FROM person_feed) THEN 'person_late'
        WHEN p.person_id IS NULL THEN 'person_deleted'
        ELSE 'resolved'
    END AS outcome
FROM installment c LEFT JOIN invoice i ON i.invoice_id = c.invoice_id LEFT JOIN person p ON p.person_id = i.person_id
