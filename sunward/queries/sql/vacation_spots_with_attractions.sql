-- A first load of the gold table with attraction counts.
SELECT arrival_city AS city, arrival_airport AS airport, COLUMNS('_person$|_f$|_pct$|_cnt$') FROM harmonized_spots_v2
