SELECT iata, city, country,
       count(*) AS n_cities,
       first(geo_id ORDER BY total_population DESC, geo_id) AS largest_geo_id,
       (SELECT count(*) FROM flight_status WHERE upper(arrival_iata_airport_code) = iata) AS n_status_rows
FROM airport_records
JOIN major_us_cities ON geo_name = city
WHERE branch = 'main'
GROUP BY iata, city, country
HAVING n_cities > 1 OR country IS DISTINCT FROM 'United States'
