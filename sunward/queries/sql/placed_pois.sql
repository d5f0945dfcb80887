-- Every combination of a place, one of its links and that link's address.
SELECT * FROM poi JOIN poi_addresses USING (poi_id) JOIN addresses USING (address_id)
