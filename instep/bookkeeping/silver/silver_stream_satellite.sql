WITH last_known AS (
    SELECT * FROM person_changes WHERE NOT removal QUALIFY place = max(place) OVER (PARTITION BY person_id)
)
SELECT t.* REPLACE (if(s.person_id IS NULL, t.surname, s.surname) AS surname)
FROM invoice_target t LEFT JOIN last_known s ON s.person_id = t.person_id
