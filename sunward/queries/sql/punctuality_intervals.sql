WITH routes AS (
    SELECT departure_airport, arrival_airport, count(*) AS n, avg(punctual::INT) AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM newest_messages
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND punctual IS NOT NULL
    GROUP BY departure_airport, arrival_airport
)
SELECT departure_airport, arrival_airport, n AS n_flights, p * 100 AS punctual_pct,
       if(p = 0, 0, (centre - margin) * 100) AS low_pct, (centre + margin) * 100 AS high_pct,
       CASE WHEN low_pct >= 50 THEN 'punctual' WHEN high_pct < 50 THEN 'unpunctual' ELSE 'undecided' END AS verdict
FROM routes
