SELECT status_id, departure_iata_airport_code, arrival_iata_airport_code,
       d.city AS departure_city, a.city AS arrival_city
FROM flight_status
LEFT JOIN airport_lookup d ON d.iata = upper(departure_iata_airport_code)
LEFT JOIN airport_lookup a ON a.iata = upper(arrival_iata_airport_code)
