-- One row per edge from the country to a place in it.
SELECT related_geo_id AS geo_id FROM geo_relationships WHERE geo_id = 'country/USA'
