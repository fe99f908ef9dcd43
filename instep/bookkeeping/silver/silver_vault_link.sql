SELECT md5('{"invoice_id":' || invoice_id || ',"person_id":' || person_id || '}') AS link_key, invoice_id, person_id,
    min(_commit_timestamp) AS first_seen, max(_commit_timestamp) AS last_seen
FROM invoice_feed
WHERE person_id IS NOT NULL
GROUP BY invoice_id, person_id
