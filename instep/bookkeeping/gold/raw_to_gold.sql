WITH silver AS (
    SELECT person_id, unit_guid, surname AS last_name, given_name AS first_name, run_no
    FROM (VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP 'infinity')) runs(run_no, cut)
    JOIN person_changes ON _commit_timestamp < cut
    QUALIFY place = max(place) OVER (PARTITION BY run_no, person_id) AND NOT removal AND is_active
), stretch AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY person_id, unit_guid, last_name, first_name ORDER BY run_no)
        AS breaks
    FROM silver
)
SELECT person_id, unit_guid, last_name, first_name, min(run_no) AS start_run, nullif(max(run_no) + 1, 4) AS end_run
FROM stretch
GROUP BY person_id, unit_guid, last_name, first_name, breaks
