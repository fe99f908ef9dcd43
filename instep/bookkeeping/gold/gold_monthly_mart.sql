WITH fact AS (
    SELECT coalesce(strftime(issued_at, '%Y-%m'), 'unknown') AS issued, coalesce(kind, 'unknown') AS kind,
        coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS code, person_id, amount,
        unnest([0, 1, 2, 3]) AS grain
    FROM invoice LEFT JOIN unit USING (unit_guid)
)
SELECT grain, if(grain > 0, issued, 'all') AS issue_month, if(grain > 1, kind, 'all') AS unit_kind,
    if(grain > 2, code, 'all') AS status, count(*) AS invoices, count(DISTINCT person_id) AS persons,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM fact
GROUP BY ALL
