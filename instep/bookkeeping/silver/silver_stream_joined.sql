SELECT i.invoice_id, i.person_id, i.unit_guid, i.status, i.amount, p.surname, p.given_name, u.title AS unit_title
FROM invoice i LEFT JOIN person p ON p.person_id = i.person_id LEFT JOIN unit u ON u.unit_guid = i.unit_guid
