-- Routes from any origin with both figures and the arrival city.
SELECT e.departure_airport, e.arrival_airport, l.city AS arrival_city, e.co2_emissions_kg_per_person, p.punctual_pct
FROM flight_emissions e
JOIN flight_punctuality p(departure_airport, arrival_airport, punctual_pct) USING (departure_airport, arrival_airport)
LEFT JOIN airport_lookup l ON l.iata = upper(e.arrival_airport)
