SELECT version, city AS arrival_city, count(*) AS n_rows
FROM (SELECT unnest(['main', 'dev']) AS version, upper(arrival_iata_airport_code) AS code FROM flight_status)
LEFT JOIN airport_records ON branch = version AND iata = code
GROUP BY ALL
