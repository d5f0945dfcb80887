SELECT geo_id, date, max(value) AS population
FROM geo_timeseries
WHERE variable_name = 'Total Population, census' AND date >= DATE '2020-01-01' AND value IS NOT NULL
GROUP BY ALL
