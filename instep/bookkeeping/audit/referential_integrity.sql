WITH pointer AS (
    SELECT 'invoice.person_id' AS relation, person_id IS NULL AS is_null,
        person_id IN (SELECT person_id FROM person) AS is_live,
        person_id IN (SELECT person_id FROM person_feed) AS is_known
    FROM invoice
    UNION ALL SELECT 'invoice.unit_guid', unit_guid IS NULL,
        unit_guid IN (SELECT unit_guid FROM unit), unit_guid IN (SELECT unit_guid FROM unit_feed) FROM invoice
    UNION ALL SELECT 'person.unit_guid', unit_guid IS NULL,
        unit_guid IN (SELECT unit_guid FROM unit), unit_guid IN (SELECT unit_guid FROM unit_feed) FROM person
    UNION ALL SELECT 'unit.parent_guid', parent_guid IS NULL,
        parent_guid IN (SELECT unit_guid FROM unit), parent_guid IN (SELECT unit_guid FROM unit_feed) FROM unit
    UNION ALL SELECT 'installment.invoice_id', invoice_id IS NULL,
        invoice_id IN (SELECT invoice_id FROM invoice), invoice_id IN (SELECT invoice_id FROM invoice_feed)
        FROM installment
), checked(relation) AS (
    VALUES ('invoice.person_id'), ('invoice.unit_guid'), ('person.unit_guid'), ('unit.parent_guid'),
        ('installment.invoice_id')
)
SELECT relation, count(is_null) AS child_rows, count(*) FILTER (is_null) AS null_refs,
    count(*) FILTER (is_live) AS resolved, count(*) FILTER (is_known AND NOT is_live) AS parent_deleted,
    count(*) FILTER (NOT is_null AND NOT is_known) AS parent_unknown
FROM checked LEFT JOIN pointer USING (relation)
GROUP BY relation
