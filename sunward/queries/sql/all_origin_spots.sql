SELECT departure_airport, arrival_airport AS airport, arrival_city AS city, w.geo_id, COLUMNS('_person$|_f$|_pct$|_cnt$')
FROM measured_routes
JOIN weather_joined_with_major_cities w ON w.geo_name = arrival_city
JOIN attractions USING (geo_id)
QUALIFY row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY total_population DESC, w.geo_id) = 1
