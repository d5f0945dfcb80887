SELECT address_id, trim(regexp_replace(lower(poi_name), ' +', ' ', 'g'), ' ') AS name_key,
       count(DISTINCT poi_id) AS n_listings, min(poi_id) AS first_poi_id
FROM poi
JOIN poi_addresses USING (poi_id)
WHERE address_id IS NOT NULL AND name_key <> ''
GROUP BY ALL
HAVING n_listings > 1
