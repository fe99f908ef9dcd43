WITH bronze AS (
    SELECT * FROM range(1, 4) runs(run_no) JOIN invoice_changes ON run_no = 3 OR _commit_timestamp < '2024-05-01'
    QUALIFY place = max(place) OVER (PARTITION BY run_no, invoice_id) AND NOT removal
)
SELECT run_no::INT AS run_no, coalesce(unit_guid, 'unknown') AS unit_guid, count(*) AS invoices,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM bronze WHERE if(run_no = 1, status = 'open', lower(trim(status, ' ')) = 'open' AND amount > 0)
GROUP BY 1, 2
