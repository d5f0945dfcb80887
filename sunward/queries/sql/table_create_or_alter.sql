SELECT estimate_id, departure_airport, arrival_airport, seats, estimated_co2_total_tonnes,
       CASE WHEN received_at >= TIMESTAMP '2025-06-16' THEN aircraft_type END AS aircraft_type,
       CASE WHEN received_at >= TIMESTAMP '2025-06-16' THEN distance_km END AS distance_km
FROM emissions
