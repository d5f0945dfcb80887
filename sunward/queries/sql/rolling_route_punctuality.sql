SELECT DISTINCT departure_airport, arrival_airport, flight_date,
       count(*) OVER one_day AS n_arrivals, avg(punctual::INT) OVER one_day * 100 AS punctual_pct,
       count(*) OVER seven_days AS n_arrivals_7d, avg(punctual::INT) OVER seven_days * 100 AS punctual_pct_7d
FROM (SELECT departure_airport, arrival_airport, scheduled_departure::DATE AS flight_date, punctual FROM status_messages)
WHERE COLUMNS(*) IS NOT NULL
WINDOW one_day AS (PARTITION BY departure_airport, arrival_airport, flight_date),
       seven_days AS (PARTITION BY departure_airport, arrival_airport ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
