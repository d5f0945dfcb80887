SELECT *
FROM status_messages
WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status_id DESC) = 1
