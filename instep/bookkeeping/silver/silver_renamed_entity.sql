WITH last_known AS (
    SELECT * FROM person_changes WHERE NOT removal QUALIFY place = max(place) OVER (PARTITION BY person_id)
)
SELECT invoice_id AS bill_no, i.person_id AS payer_no, lower(trim(status, ' ')) AS state,
    if(state IS DISTINCT FROM 'void', surname, NULL) AS payer_name
FROM invoice i LEFT JOIN last_known p ON p.person_id = i.person_id
