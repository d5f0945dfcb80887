WITH spots AS (
    SELECT later, city, airport, COLUMNS('_person$|_f$|_pct$'),
           row_number() OVER (PARTITION BY later, city, airport ORDER BY total_population DESC, geo_id) AS choice
    FROM spots_by_delivery
    WHERE departure_airport IN (SELECT airport FROM home_airport)
), loaded AS (
    SELECT * FROM spots WHERE NOT later
), delivered AS (
    SELECT * FROM spots WHERE later
)
SELECT * EXCLUDE (later, choice)
FROM (
    SELECT delivered.* FROM loaded JOIN delivered USING (city, airport) WHERE delivered.choice = 1
    UNION ALL
    SELECT * FROM loaded ANTI JOIN delivered USING (city, airport)
    UNION ALL
    SELECT * FROM delivered ANTI JOIN loaded USING (city, airport)
)
