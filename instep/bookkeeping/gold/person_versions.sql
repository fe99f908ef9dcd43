WITH counted AS (
    FROM person_changes WHERE _commit_version >= 1
    QUALIFY place = max(place) OVER (PARTITION BY person_id, _commit_timestamp)
)
SELECT person_id, unit_guid, surname, given_name, _commit_timestamp AS __START_AT,
    lead(_commit_timestamp) OVER (PARTITION BY person_id ORDER BY _commit_timestamp) AS __END_AT
FROM counted
QUALIFY _change_type <> 'delete'
