WITH changed AS (
    SELECT invoice_id, _commit_timestamp::DATE AS day, unnest(range(7))::INT AS days_later
    FROM invoice_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
)
SELECT day + days_later AS commit_date, count(*) FILTER (days_later = 0) AS change_rows,
    count(DISTINCT invoice_id) FILTER (days_later = 0) AS keys_day, count(DISTINCT invoice_id) AS keys_week
FROM changed
GROUP BY commit_date
HAVING change_rows > 0
