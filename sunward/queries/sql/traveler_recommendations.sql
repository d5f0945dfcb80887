SELECT recipient, position, home_airport, airport, city, co2_emissions_kg_per_person
FROM traveler_homes
JOIN origin_top_destinations ON departure_airport = home_airport
