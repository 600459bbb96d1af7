SELECT * FROM @valid_messages
WHERE NOT is_late
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
