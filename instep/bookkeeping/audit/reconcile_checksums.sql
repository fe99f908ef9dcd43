WITH compared AS (
    SELECT min(invoice_id) OVER () AS least_id, (max(invoice_id) OVER () - least_id) // 1024 + 1 AS width,
        invoice_id - (invoice_id - least_id) % width AS range_start,
        raw.invoice_id AS raw_id, bronze.invoice_id AS bronze_id,
        (raw.invoice_id, raw.person_id, raw.unit_guid, raw.status, raw.amount, raw.issued_at, raw.note,
            raw.channel, raw.updated_at)
        IS NOT DISTINCT FROM
        (bronze.invoice_id, bronze.person_id, bronze.unit_guid, bronze.status, bronze.amount, bronze.issued_at,
            bronze.note, bronze.channel, bronze.updated_at) AS same
    FROM (SELECT * FROM invoice_reload WHERE _deleted IS NOT TRUE) raw FULL JOIN invoice bronze USING (invoice_id)
)
SELECT range_start, count(raw_id) AS source_rows, count(bronze_id) AS replica_rows, bool_and(same) AS in_step
FROM compared GROUP BY 1
