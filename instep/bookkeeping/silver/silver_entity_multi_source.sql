WITH run(run_no, cut) AS (VALUES (1, TIMESTAMP '2024-04-01'), (2, TIMESTAMP 'infinity')),
p AS (
    FROM run JOIN person_changes ON _commit_timestamp < cut
    QUALIFY place = max(place) OVER (PARTITION BY run_no, person_id) AND NOT removal
), u AS (
    FROM run JOIN unit_changes ON _commit_timestamp < cut
    QUALIFY place = max(place) OVER (PARTITION BY run_no, unit_guid) AND NOT removal
)
SELECT run_no, person_id, surname, unit_guid, title AS unit_title, kind AS unit_kind
FROM p LEFT JOIN u USING (run_no, unit_guid)
