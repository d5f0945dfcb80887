WITH spots AS (
    SELECT later, departure_airport, airport, punctual_pct, avg_temperature_air_f,
           punctual_pct >= 50 AND avg_temperature_air_f >= 70
               AND korean_restaurant_cnt > 0 AND zoo_cnt + aquarium_cnt > 0 AS passes
    FROM spots_by_delivery
    JOIN attractions USING (geo_id)
    QUALIFY row_number() OVER (PARTITION BY later, departure_airport, airport ORDER BY total_population DESC, geo_id) = 1
)
SELECT departure_airport, airport,
       CASE WHEN bool_and(later) THEN 'added' WHEN bool_or(later) THEN 'kept' ELSE 'withdrawn' END AS change,
       max(punctual_pct) FILTER (NOT later) AS old_punctual_pct,
       max(punctual_pct) FILTER (later) AS new_punctual_pct,
       max(avg_temperature_air_f) FILTER (NOT later) AS old_temperature_f,
       max(avg_temperature_air_f) FILTER (later) AS new_temperature_f,
       count(*) FILTER (passes AND NOT later) > 0 AS was_shortlisted,
       count(*) FILTER (passes AND later) > 0 AS is_shortlisted
FROM spots
GROUP BY departure_airport, airport
