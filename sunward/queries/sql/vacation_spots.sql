SELECT arrival_city AS city, arrival_airport AS airport, COLUMNS('_person$|_f$|_pct$') FROM harmonized_spots
