WITH p AS (
    SELECT *, lead(_commit_timestamp) OVER (PARTITION BY person_id ORDER BY place) AS ends FROM person_changes
), u AS (
    SELECT *, lead(_commit_timestamp) OVER (PARTITION BY unit_guid ORDER BY place) AS ends FROM unit_changes
)
SELECT person_id, surname, unit_guid, title AS unit_title,
    greatest(p._commit_timestamp, u._commit_timestamp) AS valid_from, least(p.ends, u.ends) AS valid_to
FROM p JOIN u USING (unit_guid)
WHERE NOT p.removal AND NOT u.removal AND (valid_to IS NULL OR valid_from < valid_to)
