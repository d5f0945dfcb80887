SELECT country, postal_code, valid_date, issued_at, COLUMNS('_f$|_pct$')
FROM forecast_day
WHERE country IS NOT NULL AND postal_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, postal_code, valid_date
    ORDER BY issued_at DESC, avg_temperature_air_2m_f DESC NULLS LAST, avg_humidity_relative_2m_pct DESC NULLS LAST,
             avg_cloud_cover_tot_pct DESC NULLS LAST, probability_of_precipitation_pct DESC NULLS LAST
)
