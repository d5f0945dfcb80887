-- Each delivery's routes with every city of the arrival city's name and that delivery's weather.
WITH zips AS (
    SELECT issued_at >= TIMESTAMP '2025-06-16' AS later, postal_code,
           avg(temperature) AS avg_temperature_air_f, avg(humidity) AS avg_relative_humidity_pct,
           avg(cloud) AS avg_cloud_cover_pct, avg(rain) AS precipitation_probability_pct
    FROM us_forecasts
    GROUP BY ALL
), cities AS (
    SELECT later, geo_id, geo_name AS city, total_population, avg(COLUMNS('_f$|_pct$'))
    FROM major_city_zips
    JOIN zips USING (postal_code)
    GROUP BY ALL
)
SELECT * FROM routes_by_delivery JOIN cities USING (later, city)
