SELECT *, rank() OVER (PARTITION BY category ORDER BY round(per_100k, 6) DESC) AS city_rank
FROM (
    SELECT trim(lower(category_main), ' ') AS category, geo_id,
           count(DISTINCT poi_id) AS n_places, n_places / total_population * 100000 AS per_100k
    FROM placed_pois
    JOIN major_us_cities ON id_city = geo_id AND id_country = 'country/USA'
    WHERE category <> ''
    GROUP BY category, geo_id, total_population
)
