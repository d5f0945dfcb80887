SELECT postal_code,
       avg(temperature) AS avg_temperature_air_f, avg(humidity) AS avg_relative_humidity_pct,
       avg(cloud) AS avg_cloud_cover_pct, avg(rain) AS precipitation_probability_pct
FROM us_forecasts
GROUP BY ALL
