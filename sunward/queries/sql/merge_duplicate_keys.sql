WITH estimates AS (
    SELECT flight_id, estimate_id, seats, estimated_co2_total_tonnes, received_at FROM emissions
), loaded AS (
    SELECT * FROM estimates WHERE received_at < TIMESTAMP '2025-06-16'
), delivered AS (
    SELECT * FROM estimates WHERE received_at >= TIMESTAMP '2025-06-16'
), winners AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC, estimate_id DESC) = 1
)
SELECT winners.* FROM loaded JOIN winners USING (flight_id)
UNION ALL
SELECT * FROM loaded ANTI JOIN delivered USING (flight_id)
UNION ALL
SELECT * FROM delivered ANTI JOIN loaded USING (flight_id)
