WITH zips AS (
    SELECT geo_id, postal_code, max(issued_at) FILTER (temperature IS NOT NULL) AS latest_issue
    FROM major_city_zips
    LEFT JOIN us_forecasts USING (postal_code)
    GROUP BY ALL
)
SELECT geo_id, count(postal_code) AS n_zips, count(latest_issue) AS n_forecast_zips, min(latest_issue) AS stalest_issue
FROM (SELECT DISTINCT geo_id FROM major_us_cities)
LEFT JOIN zips USING (geo_id)
GROUP BY geo_id
