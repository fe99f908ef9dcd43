WITH compared AS (
    SELECT coalesce(r.invoice_id, b.invoice_id) AS invoice_id,
        CASE WHEN b.invoice_id IS NULL THEN 'missing' WHEN r.invoice_id IS NULL THEN 'orphan' ELSE 'changed' END
            AS finding,
        concat_ws(',',
            if(r.status IS DISTINCT FROM b.status, 'status', NULL),
            if(r.amount IS DISTINCT FROM b.amount, 'amount', NULL),
            if(r.person_id IS DISTINCT FROM b.person_id, 'person_id', NULL),
            if(r.unit_guid IS DISTINCT FROM b.unit_guid, 'unit_guid', NULL),
            if(r.issued_at IS DISTINCT FROM b.issued_at, 'issued_at', NULL),
            if(r.note IS DISTINCT FROM b.note, 'note', NULL),
            if(r.channel IS DISTINCT FROM b.channel, 'channel', NULL),
            if(r.updated_at IS DISTINCT FROM b.updated_at, 'updated_at', NULL)
        ) AS unequal
    FROM (FROM invoice_reload WHERE _deleted IS NOT TRUE) r FULL JOIN invoice b ON r.invoice_id = b.invoice_id
)
SELECT invoice_id, finding, if(finding = 'changed', unequal, NULL) AS differing_columns
FROM compared
WHERE finding <> 'changed' OR unequal <> ''
