WITH flights AS (
    SELECT departure_airport, arrival_airport, carrier_code, estimated_co2_total_tonnes / nullif(seats, 0) * 1000 AS co2
    FROM emissions
    WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC, estimate_id DESC) = 1
)
SELECT departure_airport, arrival_airport, count(*) OVER route AS n_carriers, carrier_code,
       avg(co2) AS co2_emissions_kg_per_person,
       if(n_carriers = 1, 0, sum(sum(co2)) OVER route / sum(count(*)) OVER route - avg(co2)) AS saving_kg
FROM flights
WHERE COLUMNS(*) IS NOT NULL AND co2 > 0
GROUP BY departure_airport, arrival_airport, carrier_code
WINDOW route AS (PARTITION BY departure_airport, arrival_airport)
QUALIFY row_number() OVER (route ORDER BY round(avg(co2), 6), carrier_code) = 1
