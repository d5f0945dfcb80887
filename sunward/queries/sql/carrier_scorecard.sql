SELECT CASE grouping(carrier_code, departure_airport) WHEN 0 THEN 'carrier_airport' WHEN 1 THEN 'carrier' ELSE 'total' END
           AS level,
       carrier_code, departure_airport,
       count(*) AS n_flights,
       count(*) FILTER (flight_state = 'Cancelled') AS n_cancelled,
       avg(punctual::INT) * 100 AS punctual_pct,
       avg(arrival_delay_minutes) AS mean_delay_minutes
FROM newest_messages
GROUP BY ROLLUP (carrier_code, departure_airport)
