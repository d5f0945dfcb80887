WITH connections AS (
    SELECT a.departure_airport, b.arrival_airport, a.arrival_airport AS via_airport,
           count(*) OVER (PARTITION BY a.departure_airport, b.arrival_airport) AS n_connections,
           a.co2 + b.co2 AS total_co2_kg, least(a.punctual_pct, b.punctual_pct) AS worst_punctual_pct
    FROM legs a
    JOIN legs b ON b.departure_airport = a.arrival_airport AND b.arrival_airport <> a.departure_airport
)
SELECT *
FROM connections
ANTI JOIN legs USING (departure_airport, arrival_airport)
QUALIFY 1 = row_number() OVER (
    PARTITION BY departure_airport, arrival_airport ORDER BY round(total_co2_kg, 6), via_airport
)
