WITH estimates AS (
    SELECT * FROM emissions WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC, estimate_id DESC) = 1
)
SELECT flight_id,
       CASE WHEN status_id IS NULL THEN 'estimate_only' WHEN estimate_id IS NULL THEN 'status_only' ELSE 'both' END
           AS coverage,
       status_id, estimate_id,
       CASE WHEN coverage = 'both'
           THEN (m.departure_airport = e.departure_airport AND m.arrival_airport = e.arrival_airport) IS TRUE
       END AS same_route,
       arrival_actual_ingate_timeliness AS timeliness,
       estimated_co2_total_tonnes / nullif(seats, 0) * 1000 AS co2_kg_per_seat
FROM newest_messages m
FULL JOIN estimates e USING (flight_id)
