SELECT estimate_id, arrival_airport, city AS arrival_city
FROM emissions
LEFT JOIN airport_lookup ON iata = upper(arrival_airport)
