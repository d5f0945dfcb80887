SELECT geo_id,
       min(date) AS first_date, arg_min(population, date) AS first_population,
       max(date) AS latest_date, arg_max(population, date) AS latest_population,
       latest_population / nullif(first_population, 0) AS growth_ratio,
       latest_population > 100000 AS still_major
FROM recent_populations
WHERE geo_id IN (SELECT geo_id FROM major_us_cities)
GROUP BY geo_id
