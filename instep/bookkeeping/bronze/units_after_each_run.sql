SELECT run_no, unit_guid, parent_guid, title, kind
FROM (VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP 'infinity')) runs(run_no, cut)
JOIN unit_changes ON _commit_timestamp < cut
QUALIFY place = max(place) OVER (PARTITION BY run_no, unit_guid) AND NOT removal
