WITH flights AS (
    SELECT flight_id, geo_id, scheduled_departure, scheduled_arrival
    FROM newest_messages
    JOIN airport_lookup ON iata = upper(arrival_airport)
    JOIN major_us_cities ON geo_name = city
    WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY total_population DESC, geo_id) = 1
), known AS (
    SELECT flight_id, rain
    FROM flights
    JOIN (SELECT DISTINCT geo_id, postal_code FROM major_city_zips) USING (geo_id)
    JOIN us_forecasts USING (postal_code)
    WHERE valid_date = scheduled_arrival::DATE AND issued_at <= scheduled_departure AND rain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id, postal_code ORDER BY issued_at DESC, rain DESC) = 1
)
SELECT flight_id, geo_id, count(rain) AS n_zips, avg(rain) AS precipitation_probability_pct
FROM flights
LEFT JOIN known USING (flight_id)
GROUP BY ALL
