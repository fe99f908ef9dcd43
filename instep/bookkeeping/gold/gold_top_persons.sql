WITH billed AS (
    SELECT strftime(issued_at, '%Y-%m') AS issue_month, person_id, count(*) AS invoices,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
    FROM invoice WHERE person_id IS NOT NULL AND issued_at IS NOT NULL GROUP BY ALL
)
SELECT issue_month, row_number() OVER (PARTITION BY issue_month ORDER BY total DESC, person_id)::INT AS rank_no,
    person_id, surname, invoices, total
FROM billed LEFT JOIN person USING (person_id)
QUALIFY rank_no <= 10
