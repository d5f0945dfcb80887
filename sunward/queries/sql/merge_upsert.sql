SELECT flight_id, status_id, flight_state, arrival_delay_minutes, arrival_actual_ingate_timeliness, updated_at
FROM flight_status
QUALIFY flight_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY flight_id ORDER BY received_at >= TIMESTAMP '2025-06-16' DESC, updated_at DESC, status_id DESC
)
