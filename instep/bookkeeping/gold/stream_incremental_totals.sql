SELECT person_id, count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM invoice
WHERE person_id IS NOT NULL
GROUP BY person_id
