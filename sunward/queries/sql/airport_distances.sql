-- The distance from each airport to the addresses within half a degree of its latitude, which is 55 km.
SELECT iata, address_id, id_city,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(a.latitude - p.latitude) / 2) ^ 2
           + cos(radians(p.latitude)) * cos(radians(a.latitude)) * sin(radians(a.longitude - p.longitude) / 2) ^ 2
       ))) AS distance_km
FROM located_airports p
JOIN addresses a ON a.latitude BETWEEN p.latitude - 0.5 AND p.latitude + 0.5
WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
