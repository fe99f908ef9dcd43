SELECT person_id, surname, given_name, unit_guid, email, card_no, birth_text, is_active, updated_at,
    _change_type AS _operation
FROM person_newest
WHERE _change_type <> 'delete'
