WITH checked AS (
    SELECT invoice_id, concat_ws(',',
        if(amount >= 0, NULL, 'amount'),
        if(issued_at >= '2000-01-01' AND issued_at <= _commit_timestamp, NULL, 'issued_at'),
        if(person_id IN (SELECT person_id FROM person), NULL, 'person'),
        if(lower(trim(status, ' ')) IN ('draft', 'open', 'paid', 'void', 'disputed'), NULL, 'status')
    ) AS broken
    FROM invoice
)
SELECT invoice_id, if(broken = '', 'silver', 'quarantine') AS place, nullif(broken, '') AS reasons FROM checked
