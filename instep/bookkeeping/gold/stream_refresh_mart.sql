SELECT unit_guid, count(*) AS invoices, count(DISTINCT person_id) AS persons, max(amount) AS largest_amount
FROM invoice WHERE unit_guid IS NOT NULL GROUP BY 1
