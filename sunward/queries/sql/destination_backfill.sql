WITH days AS (
    SELECT received_at::DATE AS snapshot_date FROM emissions
    UNION SELECT received_at::DATE FROM flight_status
    UNION SELECT issued_at::DATE FROM forecast_day
), co2 AS (
    SELECT snapshot_date, departure_airport, arrival_airport, avg(kg_per_seat) AS co2_emissions_kg_per_person
    FROM seat_estimates JOIN days ON received_at::DATE <= snapshot_date
    GROUP BY ALL
), arrivals AS (
    SELECT snapshot_date, departure_airport, arrival_airport, avg(punctual::INT) * 100 AS punctual_pct
    FROM status_messages JOIN days ON received_at::DATE <= snapshot_date
    WHERE punctual IS NOT NULL
    GROUP BY ALL
), zips AS (
    SELECT snapshot_date, postal_code,
           avg(temperature) AS avg_temperature_air_f, avg(humidity) AS avg_relative_humidity_pct,
           avg(cloud) AS avg_cloud_cover_pct, avg(rain) AS precipitation_probability_pct
    FROM us_forecasts JOIN days ON issued_at::DATE <= snapshot_date
    GROUP BY ALL
), cities AS (
    SELECT snapshot_date, geo_id, geo_name AS city, total_population, avg(COLUMNS('_f$|_pct$'))
    FROM major_city_zips JOIN zips USING (postal_code)
    GROUP BY ALL
)
SELECT snapshot_date, departure_airport, arrival_airport AS airport, city, geo_id, COLUMNS('_person$|_f$|_pct$|_cnt$')
FROM co2
JOIN arrivals USING (snapshot_date, departure_airport, arrival_airport)
JOIN airport_lookup ON iata = upper(arrival_airport)
JOIN cities USING (snapshot_date, city)
JOIN attractions USING (geo_id)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, departure_airport, arrival_airport ORDER BY total_population DESC, geo_id) = 1
