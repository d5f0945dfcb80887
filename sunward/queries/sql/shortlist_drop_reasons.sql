WITH routes AS (
    SELECT departure_airport, arrival_airport FROM emissions
    UNION
    SELECT departure_airport, arrival_airport FROM status_messages
)
SELECT r.departure_airport, r.arrival_airport,
       CASE
           WHEN e.co2_emissions_kg_per_person IS NULL THEN 'no_emissions'
           WHEN p.punctual_pct IS NULL THEN 'no_punctuality'
           WHEN l.city IS NULL THEN 'unknown_airport'
           WHEN NOT EXISTS (SELECT 1 FROM major_us_cities WHERE geo_name = l.city) THEN 'not_major_city'
           WHEN NOT EXISTS (SELECT 1 FROM weather_joined_with_major_cities WHERE geo_name = l.city) THEN 'no_weather'
           WHEN s.geo_id IS NULL THEN 'no_attractions'
           WHEN s.punctual_pct < 50 THEN 'unpunctual'
           WHEN s.avg_temperature_air_f IS NULL OR s.avg_temperature_air_f < 70 THEN 'too_cold'
           WHEN s.korean_restaurant_cnt = 0 OR s.zoo_cnt + s.aquarium_cnt = 0 THEN 'wrong_attractions'
           ELSE 'shortlisted'
       END AS reason
FROM routes r
LEFT JOIN flight_emissions e USING (departure_airport, arrival_airport)
LEFT JOIN flight_punctuality p(departure_airport, arrival_airport, punctual_pct) USING (departure_airport, arrival_airport)
LEFT JOIN airport_lookup l ON l.iata = upper(r.arrival_airport)
LEFT JOIN all_origin_spots s ON s.departure_airport = r.departure_airport AND s.airport = r.arrival_airport
WHERE r.departure_airport IS NOT NULL AND r.arrival_airport IS NOT NULL
