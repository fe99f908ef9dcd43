WITH cell AS (
    SELECT DISTINCT person_id, _commit_version, _commit_timestamp, _change_type, column_name, content
    FROM person_feed UNPIVOT INCLUDE NULLS (content FOR column_name IN (surname, given_name, unit_guid, email))
)
SELECT person_id, _commit_version, column_name, o.content AS old_value, n.content AS new_value,
    n._commit_timestamp AS changed_at
FROM cell o JOIN cell n USING (person_id, _commit_version, column_name)
WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage' AND o.content IS DISTINCT
FROM n.content
