SELECT 'flight_emissions' AS view_name,
       'departure_airport,arrival_airport,co2_emissions_kg_per_person' AS column_names,
       count(*) AS n_rows
FROM flight_emissions
UNION ALL
SELECT 'flight_punctuality', 'departure_iata_airport_code,arrival_iata_airport_code,punctual_pct', count(*)
FROM flight_punctuality
UNION ALL
SELECT 'flights_from_home', 'departure_airport,arrival_airport,arrival_city,co2_emissions_kg_per_person,punctual_pct',
       count(*)
FROM flights_from_home
UNION ALL
SELECT 'weather_forecast',
       'postal_code,avg_temperature_air_f,avg_relative_humidity_pct,avg_cloud_cover_pct,precipitation_probability_pct',
       count(*)
FROM weather_forecast
UNION ALL
SELECT 'major_us_cities', 'geo_id,geo_name,total_population', count(*)
FROM major_us_cities
UNION ALL
SELECT 'zip_codes_in_city', 'city_geo_id,city_geo_name,zip_geo_id,zip_geo_name', count(*)
FROM zip_codes_in_city
UNION ALL
SELECT 'weather_joined_with_major_cities',
       'geo_id,geo_name,total_population,'
           || 'avg_temperature_air_f,avg_relative_humidity_pct,avg_cloud_cover_pct,precipitation_probability_pct',
       count(*)
FROM weather_joined_with_major_cities
UNION ALL
SELECT 'attractions', 'geo_id,geo_name,aquarium_cnt,zoo_cnt,korean_restaurant_cnt', count(*)
FROM attractions
