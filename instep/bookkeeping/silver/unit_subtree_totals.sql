WITH RECURSIVE subtree AS (
    SELECT unit_guid, unit_guid AS member FROM unit
    UNION
    SELECT s.unit_guid, u.unit_guid FROM subtree s JOIN unit u ON u.parent_guid = s.member
)
SELECT s.unit_guid, count(DISTINCT member) AS units, count(invoice_id) AS invoices,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM subtree s LEFT JOIN invoice i ON i.unit_guid = s.member
GROUP BY s.unit_guid
