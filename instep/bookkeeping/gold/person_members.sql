WITH person_runs AS (
    SELECT *, _commit_timestamp >= '2024-04-01' AS second_run FROM person_changes WHERE NOT removal
), arrivals AS (
    SELECT person_id, first(surname ORDER BY place DESC) AS surname, min(second_run) AS arrived
    FROM person_runs GROUP BY 1
), mentions AS (
    SELECT person_id, min(_commit_timestamp >= '2024-04-01') AS mentioned
    FROM invoice_feed WHERE person_id IS NOT NULL GROUP BY 1
)
SELECT person_id, surname, arrived IS NULL AS is_inferred,
    arrived IS NULL OR (mentioned < arrived) IS TRUE AS was_inferred
FROM arrivals FULL JOIN mentions USING (person_id)
