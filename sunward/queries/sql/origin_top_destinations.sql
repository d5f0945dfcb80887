SELECT departure_airport,
       row_number() OVER (
           PARTITION BY departure_airport ORDER BY round(co2_emissions_kg_per_person, 6), airport
       )::INT AS position,
       airport, city, co2_emissions_kg_per_person, punctual_pct, avg_temperature_air_f
FROM all_origin_spots
WHERE punctual_pct >= 50 AND avg_temperature_air_f >= 70 AND korean_restaurant_cnt > 0 AND zoo_cnt + aquarium_cnt > 0
QUALIFY position <= 10
