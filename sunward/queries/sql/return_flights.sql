WITH flights AS (
    SELECT *
    FROM (
        SELECT flight_id, departure_airport, arrival_airport, scheduled_departure, scheduled_arrival
        FROM newest_messages
        WHERE flight_state IS DISTINCT FROM 'Cancelled'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT o.flight_id, o.departure_airport, o.arrival_airport, o.scheduled_arrival,
       b.flight_id AS return_flight_id, b.scheduled_departure AS return_departure,
       date_diff('microsecond', o.scheduled_arrival, b.scheduled_departure) / 3.6e9 AS stay_hours
FROM flights o
LEFT JOIN flights b
    ON b.departure_airport = o.arrival_airport AND b.arrival_airport = o.departure_airport
    AND b.scheduled_departure BETWEEN o.scheduled_arrival + INTERVAL 5 DAYS AND o.scheduled_arrival + INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY o.flight_id ORDER BY b.scheduled_departure DESC, b.flight_id DESC) = 1
