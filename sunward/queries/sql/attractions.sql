SELECT geo_id, geo_name,
       count(*) FILTER (category_main = 'Aquarium') AS aquarium_cnt,
       count(*) FILTER (category_main = 'Zoo') AS zoo_cnt,
       count(*) FILTER (category_main = 'Korean Restaurant') AS korean_restaurant_cnt
FROM placed_pois
JOIN major_us_cities ON id_city = geo_id AND id_country = 'country/USA'
GROUP BY geo_id, geo_name
HAVING aquarium_cnt + zoo_cnt + korean_restaurant_cnt > 0
