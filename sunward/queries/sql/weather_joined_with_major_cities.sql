SELECT geo_id, geo_name, total_population, avg(COLUMNS('_f$|_pct$'))
FROM major_city_zips
JOIN weather_forecast USING (postal_code)
GROUP BY ALL
