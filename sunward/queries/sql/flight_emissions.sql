SELECT departure_airport, arrival_airport, avg(kg_per_seat) AS co2_emissions_kg_per_person
FROM seat_estimates
GROUP BY ALL
