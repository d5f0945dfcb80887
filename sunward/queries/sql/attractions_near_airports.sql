WITH near AS (
    SELECT iata, poi_id, category_main
    FROM airport_distances
    JOIN poi_addresses USING (address_id)
    JOIN poi USING (poi_id)
    WHERE distance_km <= 40
)
SELECT iata,
       count(DISTINCT poi_id) FILTER (category_main = 'Aquarium') AS aquarium_cnt,
       count(DISTINCT poi_id) FILTER (category_main = 'Zoo') AS zoo_cnt,
       count(DISTINCT poi_id) FILTER (category_main = 'Korean Restaurant') AS korean_restaurant_cnt
FROM located_airports
LEFT JOIN near USING (iata)
GROUP BY iata
