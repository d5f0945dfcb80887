WITH RECURSIVE reached(airport, n_legs, n_itineraries) USING KEY (airport) AS (
    SELECT airport, 0, 1::BIGINT FROM home_airport
    UNION ALL
    SELECT l.arrival_airport, min(r.n_legs) + 1, sum(r.n_itineraries)::BIGINT
    FROM reached r
    JOIN legs l ON l.departure_airport = r.airport
    WHERE l.arrival_airport NOT IN (SELECT airport FROM recurring.reached)
    GROUP BY l.arrival_airport
)
SELECT airport, city, n_legs, n_itineraries
FROM reached
LEFT JOIN airport_lookup ON iata = upper(airport)
WHERE n_legs > 0
