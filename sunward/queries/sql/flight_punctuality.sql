SELECT departure_iata_airport_code, arrival_iata_airport_code, avg(punctual::INT) * 100 AS punctual_pct
FROM status_messages
WHERE punctual IS NOT NULL
GROUP BY ALL
