WITH delivered AS (
    SELECT city, airport FROM spots_by_delivery WHERE later AND departure_airport IN (SELECT airport FROM home_airport)
)
SELECT *, (punctual_pct >= 50 AND avg_temperature_air_f >= 70) IS TRUE AS still_offered
FROM vacation_spots_refresh
ANTI JOIN delivered USING (city, airport)
