SELECT iata, latitude, longitude
FROM airport_records
WHERE branch = 'main' AND abs(latitude) <= 90 AND abs(longitude) <= 180
