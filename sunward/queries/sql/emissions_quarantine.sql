SELECT estimate_id,
       CASE
           WHEN (departure_airport SIMILAR TO '[A-Z]{3}' AND arrival_airport SIMILAR TO '[A-Z]{3}') IS NOT TRUE
               THEN 'bad_airport'
           WHEN seats IS NULL OR seats <= 0 THEN 'bad_seats'
           WHEN estimated_co2_total_tonnes IS NULL OR estimated_co2_total_tonnes < 0 THEN 'bad_tonnes'
           ELSE 'accepted'
       END AS outcome,
       n_copies,
       CASE WHEN outcome = 'accepted' THEN estimated_co2_total_tonnes / seats * 1000 END AS co2_kg_per_seat
FROM (SELECT DISTINCT *, count(*) OVER (PARTITION BY estimate_id) AS n_copies FROM emissions)
