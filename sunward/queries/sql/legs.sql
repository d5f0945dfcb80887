SELECT departure_airport, arrival_airport, co2_emissions_kg_per_person AS co2, punctual_pct
FROM measured_routes
WHERE departure_airport <> arrival_airport AND '' NOT IN (departure_airport, arrival_airport) AND co2 > 0
