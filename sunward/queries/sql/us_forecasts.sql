-- US forecast rows with short names for the measures.
SELECT postal_code, issued_at, valid_date,
       avg_temperature_air_2m_f AS temperature, avg_humidity_relative_2m_pct AS humidity,
       avg_cloud_cover_tot_pct AS cloud, probability_of_precipitation_pct AS rain
FROM forecast_day
WHERE country = 'US'
