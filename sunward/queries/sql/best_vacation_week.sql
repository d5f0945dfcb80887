WITH days AS (
    SELECT geo_id, valid_date, avg(avg_temperature_air_2m_f) AS temperature, avg(probability_of_precipitation_pct) AS rain
    FROM (SELECT DISTINCT geo_id, postal_code FROM major_city_zips)
    JOIN latest_forecast USING (postal_code)
    WHERE country = 'US'
    GROUP BY ALL
), warm_weeks AS (
    SELECT s.geo_id, s.valid_date AS start_date,
           avg(d.temperature) AS avg_temperature_air_f, avg(d.rain) AS precipitation_probability_pct
    FROM days s
    JOIN days d ON d.geo_id = s.geo_id AND d.valid_date BETWEEN s.valid_date AND s.valid_date + 6
    GROUP BY ALL
    HAVING count(d.temperature + d.rain) = 7 AND round(avg_temperature_air_f, 6) >= 70
)
SELECT *, count(*) OVER (PARTITION BY geo_id) AS n_warm_weeks
FROM warm_weeks
QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY round(precipitation_probability_pct, 6), start_date) = 1
