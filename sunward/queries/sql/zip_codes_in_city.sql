SELECT geo_id AS city_geo_id, geo_name AS city_geo_name, related_geo_id AS zip_geo_id, related_geo_name AS zip_geo_name
FROM geo_relationships
JOIN us_children USING (geo_id)
WHERE level = 'City' AND related_level = 'CensusZipCodeTabulationArea'
