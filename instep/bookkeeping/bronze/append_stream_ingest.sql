SELECT event_id, ts, user_id, event_type, value, props, 'raw.dbo' AS _source
FROM events
