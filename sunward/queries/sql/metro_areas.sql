WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.city_geo_id AS city, b.city_geo_id AS neighbour
    FROM zip_codes_in_city a
    JOIN zip_codes_in_city b USING (zip_geo_id)
), connected(city_geo_id, city) AS (
    SELECT city_geo_id, city_geo_id FROM zip_codes_in_city
    UNION
    SELECT city_geo_id, neighbour FROM connected JOIN neighbours USING (city)
), members AS (
    SELECT city_geo_id, min(city) AS metro_id, count(*) AS n_cities FROM connected GROUP BY ALL
), zips AS (
    SELECT metro_id, count(DISTINCT zip_geo_id) AS n_zips
    FROM members
    JOIN zip_codes_in_city USING (city_geo_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN zips USING (metro_id)
