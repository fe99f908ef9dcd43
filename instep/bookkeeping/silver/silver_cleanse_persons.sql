WITH parsed AS (
    SELECT *, lower(trim(email, ' ')) AS address,
        CASE
            WHEN regexp_full_match(birth_text, '\d{4}-\d\d-\d\d') THEN try_strptime(birth_text, '%Y-%m-%d')
            WHEN regexp_full_match(birth_text, '\d\d/\d\d/\d{4}') THEN try_strptime(birth_text, '%d/%m/%Y')
        END::DATE AS born
    FROM person
)
SELECT person_id,
    nullif(trim(regexp_replace(surname, ' +', ' ', 'g'), ' '), '') AS last_name,
    nullif(trim(regexp_replace(given_name, ' +', ' ', 'g'), ' '), '') AS first_name,
    if(address LIKE '_%@_%' AND address NOT LIKE '%@%@%' AND address NOT LIKE '% %', address, NULL) AS email,
    if(born >= DATE '1900-01-01', born, NULL) AS birth_date,
    CASE is_active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END AS standing
FROM parsed
