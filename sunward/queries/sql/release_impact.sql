WITH spots AS (
    SELECT branch, departure_airport, arrival_airport AS airport, geo_id, city
    FROM measured_routes
    JOIN airport_records ON iata = upper(arrival_airport)
    JOIN weather_joined_with_major_cities ON geo_name = city
    WHERE geo_id IN (SELECT geo_id FROM attractions)
    QUALIFY row_number() OVER (PARTITION BY branch, departure_airport, airport ORDER BY total_population DESC, geo_id) = 1
)
SELECT departure_airport, airport,
       CASE WHEN m.geo_id IS NULL THEN 'added' WHEN d.geo_id IS NULL THEN 'removed' ELSE 'moved' END AS change,
       m.geo_id AS main_geo_id, m.city AS main_city, d.geo_id AS dev_geo_id, d.city AS dev_city
FROM (SELECT * FROM spots WHERE branch = 'main') m
FULL JOIN (SELECT * FROM spots WHERE branch = 'dev') d USING (departure_airport, airport)
WHERE m.geo_id IS DISTINCT FROM d.geo_id
