SELECT p.iata, address_id, id_city, distance_km
FROM located_airports p
LEFT JOIN airport_distances d
    ON d.iata = p.iata AND distance_km <= 25 AND address_id IS NOT NULL AND id_city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.iata ORDER BY round(distance_km, 6), address_id, id_city) = 1
