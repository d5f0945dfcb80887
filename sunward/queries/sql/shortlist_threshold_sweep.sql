WITH tested AS (
    SELECT *, round(punctual_pct, 6) >= min_punctual_pct AND round(avg_temperature_air_f, 6) >= min_temperature_f AS passes
    FROM (
        SELECT *, unnest([60, 65, 70, 75, 80]) AS min_temperature_f
        FROM (SELECT *, unnest([40, 50, 60, 70, 80]) AS min_punctual_pct FROM all_origin_spots)
    )
)
SELECT departure_airport, min_punctual_pct, min_temperature_f,
       count(*) FILTER (passes) AS n_spots, min(co2_emissions_kg_per_person) FILTER (passes) AS lowest_co2_kg
FROM tested
GROUP BY ALL
