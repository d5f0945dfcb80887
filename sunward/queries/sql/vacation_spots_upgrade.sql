WITH winners AS (
    SELECT arrival_city AS city, arrival_airport AS airport, COLUMNS('_person$|_f$|_pct$|_cnt$')
    FROM harmonized_spots_v2
    QUALIFY row_number() OVER (PARTITION BY city, airport ORDER BY total_population DESC, geo_id) = 1
)
SELECT winners.* FROM vacation_spots JOIN winners USING (city, airport)
UNION ALL BY NAME
SELECT * FROM vacation_spots ANTI JOIN winners USING (city, airport)
