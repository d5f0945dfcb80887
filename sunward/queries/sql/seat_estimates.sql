-- The estimates from which CO2 per seat can be worked out.
SELECT *
FROM (SELECT *, estimated_co2_total_tonnes / nullif(seats, 0) * 1000 AS kg_per_seat FROM emissions)
WHERE kg_per_seat IS NOT NULL
