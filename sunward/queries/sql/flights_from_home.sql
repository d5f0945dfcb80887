SELECT r.* FROM measured_routes r JOIN home_airport h ON h.airport = r.departure_airport
