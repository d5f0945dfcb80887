SELECT * FROM flights_from_home JOIN weather_joined_with_major_cities ON arrival_city = geo_name
