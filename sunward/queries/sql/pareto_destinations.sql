WITH usable AS (
    SELECT *, round(co2_emissions_kg_per_person, 6) AS co2, round(punctual_pct, 6) AS punctual,
           round(avg_temperature_air_f, 6) AS warmth
    FROM all_origin_spots
    WHERE avg_temperature_air_f IS NOT NULL
)
SELECT departure_airport, airport, city, co2_emissions_kg_per_person, punctual_pct, avg_temperature_air_f
FROM usable s
WHERE NOT EXISTS (
    SELECT 1
    FROM usable r
    WHERE r.departure_airport = s.departure_airport
      AND r.co2 <= s.co2 AND r.punctual >= s.punctual AND r.warmth >= s.warmth
      AND (r.co2 < s.co2 OR r.punctual > s.punctual OR r.warmth > s.warmth)
)
