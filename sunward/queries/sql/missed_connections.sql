WITH flights AS (
    SELECT * FROM newest_messages
    WHERE departure_airport <> arrival_airport AND '' NOT IN (departure_airport, arrival_airport)
      AND scheduled_arrival > scheduled_departure
), classed AS (
    SELECT i.departure_airport, i.arrival_airport AS via_airport,
           CASE WHEN 'Cancelled' IN (i.flight_state, o.flight_state) THEN 'cancelled'
                WHEN i.arrival_delay_minutes IS NULL THEN 'unknown'
                WHEN i.scheduled_arrival + to_minutes(i.arrival_delay_minutes + 45) > o.scheduled_departure THEN 'missed'
                ELSE 'made' END AS class
    FROM flights i
    JOIN flights o ON o.departure_airport = i.arrival_airport AND o.arrival_airport <> i.departure_airport
     AND o.scheduled_departure - i.scheduled_arrival BETWEEN INTERVAL 45 MINUTE AND INTERVAL 240 MINUTE
)
SELECT departure_airport, via_airport, count(*) AS n_connections,
       count(*) FILTER (class = 'cancelled') AS n_cancelled, count(*) FILTER (class = 'unknown') AS n_unknown,
       count(*) FILTER (class = 'missed') AS n_missed, count(*) FILTER (class = 'made') AS n_made,
       avg((class = 'made')::INT) FILTER (class <> 'unknown') * 100 AS made_pct
FROM classed
GROUP BY ALL
