WITH RECURSIVE registration AS (
    SELECT person_id, card_no, lower(trim(email, ' ')) AS address FROM person
), link AS (
    SELECT a.person_id, b.person_id AS other FROM registration a JOIN registration b USING (card_no) WHERE card_no <> ''
    UNION
    SELECT a.person_id, b.person_id FROM registration a JOIN registration b USING (address)
    WHERE address LIKE '%@%' AND address <> 'none@mail.invalid'
), reach AS (
    SELECT person_id, person_id AS other FROM registration
    UNION
    SELECT reach.person_id, link.other FROM reach JOIN link ON link.person_id = reach.other
)
SELECT person_id, min(other) AS master_id, count(*) AS members FROM reach GROUP BY person_id
