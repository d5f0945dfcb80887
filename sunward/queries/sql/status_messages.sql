-- Status messages with short names for the route, and whether they report a punctual arrival.
SELECT *,
       departure_iata_airport_code AS departure_airport,
       arrival_iata_airport_code AS arrival_airport,
       arrival_actual_ingate_timeliness IN ('OnTime', 'Early') AS punctual
FROM flight_status
