WITH counted AS (
    FROM person_changes QUALIFY place = max(place) OVER (PARTITION BY person_id, _commit_timestamp)
), turn AS (
    SELECT *, first_value(email) OVER (PARTITION BY person_id ORDER BY removal, place DESC) AS last_email
    FROM counted
    WINDOW in_time AS (PARTITION BY person_id ORDER BY _commit_timestamp)
    QUALIFY removal OR lag(removal) OVER in_time IS NOT FALSE
        OR surname IS DISTINCT FROM lag(surname) OVER in_time OR unit_guid IS DISTINCT FROM lag(unit_guid) OVER in_time
)
SELECT person_id, surname, unit_guid, last_email AS email, _commit_timestamp AS __START_AT,
    lead(_commit_timestamp) OVER (PARTITION BY person_id ORDER BY _commit_timestamp) AS __END_AT
FROM turn
QUALIFY NOT removal
