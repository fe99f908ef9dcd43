WITH
-- Each feed's distinct changes, with what they do and their place in commit order.
invoice_changes AS (
    SELECT DISTINCT *, (_commit_timestamp, _commit_version, _change_type) AS place,
        _change_type = 'delete' OR _deleted::INT IS NOT DISTINCT FROM 1 AS removal,
        if(removal, 'D', if(_change_type = 'insert', 'I', if(_deleted::INT = 0, 'U', 'NULL'))) AS _operation
    FROM invoice_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
person_changes AS (
    SELECT DISTINCT *, (_commit_timestamp, _commit_version, _change_type) AS place,
        _change_type = 'delete' OR _deleted::INT IS NOT DISTINCT FROM 1 AS removal,
        if(removal, 'D', if(_change_type = 'insert', 'I', if(_deleted::INT = 0, 'U', 'NULL'))) AS _operation
    FROM person_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
unit_changes AS (
    SELECT DISTINCT *, (_commit_timestamp, _commit_version, _change_type) AS place,
        _change_type = 'delete' OR _deleted::INT IS NOT DISTINCT FROM 1 AS removal,
        if(removal, 'D', if(_change_type = 'insert', 'I', if(_deleted::INT = 0, 'U', 'NULL'))) AS _operation
    FROM unit_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
installment_changes AS (
    SELECT DISTINCT *, (_commit_timestamp, _commit_version, _change_type) AS place,
        _change_type = 'delete' OR _deleted::INT IS NOT DISTINCT FROM 1 AS removal,
        if(removal, 'D', if(_change_type = 'insert', 'I', if(_deleted::INT = 0, 'U', 'NULL'))) AS _operation
    FROM installment_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
voucher_changes AS (
    SELECT DISTINCT *, 'raw.' || schema_name AS _source, (_commit_timestamp, _commit_version, _change_type) AS place,
        _change_type = 'delete' OR _deleted::INT IS NOT DISTINCT FROM 1 AS removal,
        if(removal, 'D', if(_change_type = 'insert', 'I', if(_deleted::INT = 0, 'U', 'NULL'))) AS _operation
    FROM voucher_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
-- Each key's newest change.
invoice_newest AS (SELECT * FROM invoice_changes QUALIFY place = max(place) OVER (PARTITION BY invoice_id)),
person_newest AS (SELECT * FROM person_changes QUALIFY place = max(place) OVER (PARTITION BY person_id)),
unit_newest AS (SELECT * FROM unit_changes QUALIFY place = max(place) OVER (PARTITION BY unit_guid)),
voucher_newest AS (SELECT * FROM voucher_changes QUALIFY place = max(place) OVER (PARTITION BY _source, voucher_id)),
installment_newest AS (
    SELECT * FROM installment_changes QUALIFY place = max(place) OVER (PARTITION BY invoice_id, installment_no)
),
-- The live rows.
invoice AS (SELECT * FROM invoice_newest WHERE NOT removal),
person AS (SELECT * FROM person_newest WHERE NOT removal),
unit AS (SELECT * FROM unit_newest WHERE NOT removal),
voucher AS (SELECT * FROM voucher_newest WHERE NOT removal),
installment AS (SELECT * FROM installment_newest WHERE NOT removal),
-- The schemas whose vouchers are unified.
voucher_sources AS (
    SELECT DISTINCT schema_name FROM table_listing JOIN schema_tags ON table_schema = schema_name
    WHERE table_name = 'voucher' AND tag_name = 'product' AND tag_value = 'books'
),
-- The dictionary, with one row per column.
described AS (
    SELECT database_name, schema_name, table_name, lower(column_name) AS column_name,
        CASE
            WHEN bool_or(is_pk = 'PK') THEN 'PK'
            WHEN bool_or(coalesce(is_pk, '0') = '0' AND trim(fk_ref, ' ') <> '') THEN 'FK'
            ELSE 'other'
        END AS key_role,
        min(lower(column_type)) AS column_type,
        min(nullif(trim(fk_ref, ' '), '')) AS referenced_table,
        min(column_no) AS column_no,
        coalesce(bool_or(column_type IN ('int', 'bigint')), false) AS is_integer
    FROM data_dictionary
    GROUP BY 1, 2, 3, 4
)
