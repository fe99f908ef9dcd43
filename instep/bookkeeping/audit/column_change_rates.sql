WITH cells AS (
    SELECT DISTINCT person_id, _commit_version, _change_type,
        unnest(['surname', 'given_name', 'unit_guid', 'email', 'card_no', 'birth_text', 'is_active']) AS column_name,
        unnest([surname, given_name, unit_guid, email, card_no, birth_text, is_active::VARCHAR]) AS value
    FROM person_feed
), updates AS (
    SELECT person_id, column_name, a.value IS DISTINCT FROM b.value AS changed,
        count(*) FILTER (a.value IS DISTINCT FROM b.value) OVER (PARTITION BY person_id, _commit_version) AS width
    FROM cells a JOIN cells b USING (person_id, _commit_version, column_name)
    WHERE a._change_type = 'update_preimage' AND b._change_type = 'update_postimage'
)
SELECT column_name, count(*) AS updates, count(*) FILTER (changed) AS changed,
    count(*) FILTER (changed AND width = 1) AS changed_alone
FROM updates GROUP BY 1
