-- Each major city with the postal code of each of its zip rows, repeats included.
SELECT c.*, z.zip_geo_name AS postal_code
FROM zip_codes_in_city z
JOIN major_us_cities c ON z.city_geo_id = c.geo_id
