SELECT * FROM invoice_target t
WHERE NOT EXISTS (
    FROM person_feed s
    WHERE s.person_id = t.person_id AND t.status = 'draft'
        AND (s._change_type = 'delete' OR (s._change_type = 'update_postimage' AND s._deleted = 1))
)
