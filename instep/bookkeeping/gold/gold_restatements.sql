WITH dated AS (
    SELECT *, if(_commit_version = 0, '', strftime(_commit_timestamp, '%Y-%m')) AS period FROM invoice_changes
), months AS (
    SELECT restated_in, lag(restated_in) OVER (ORDER BY restated_in) AS month_before
    FROM (SELECT period AS restated_in FROM dated UNION SELECT '')
), reported AS (
    SELECT restated_in AS closed, strftime(issued_at, '%Y-%m') AS issue_month, coalesce(amount, 0) AS amount
    FROM months JOIN dated ON period <= restated_in
    QUALIFY (period, place) = max((period, place)) OVER (PARTITION BY restated_in, invoice_id) AND NOT removal
)
SELECT issue_month, restated_in, sum(if(closed = restated_in, 1, -1))::BIGINT AS invoices,
    sum(if(closed = restated_in, amount, -amount))::DECIMAL(28, 2) AS total
FROM months JOIN reported ON closed IN (restated_in, month_before)
WHERE month_before IS NOT NULL AND issue_month < restated_in
GROUP BY issue_month, restated_in
HAVING invoices <> 0 OR total <> 0
