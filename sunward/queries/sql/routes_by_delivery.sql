-- The measured routes of the first and of the later delivery.
WITH co2 AS (
    SELECT received_at >= TIMESTAMP '2025-06-16' AS later, departure_airport, arrival_airport,
           avg(kg_per_seat) AS co2_emissions_kg_per_person
    FROM seat_estimates
    GROUP BY ALL
), arrivals AS (
    SELECT received_at >= TIMESTAMP '2025-06-16' AS later, departure_airport, arrival_airport,
           avg(punctual::INT) * 100 AS punctual_pct
    FROM status_messages
    WHERE punctual IS NOT NULL
    GROUP BY ALL
)
SELECT later, departure_airport, city, arrival_airport AS airport, co2_emissions_kg_per_person, punctual_pct
FROM co2
JOIN arrivals USING (later, departure_airport, arrival_airport)
JOIN airport_lookup ON iata = upper(arrival_airport)
