SELECT as_of, invoice_id, person_id, status, amount, _commit_version
FROM (VALUES (TIMESTAMP '2024-02-01'), (TIMESTAMP '2024-04-01'), (TIMESTAMP '2024-06-01')) moments(as_of)
JOIN invoice_changes ON _commit_timestamp <= as_of
QUALIFY place = max(place) OVER (PARTITION BY as_of, invoice_id) AND NOT removal
