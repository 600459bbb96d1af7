SELECT event_id AS msg_key, * FROM @event_projection
