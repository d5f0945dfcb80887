SELECT * FROM vacation_spots WHERE punctual_pct >= 50 AND avg_temperature_air_f >= 70
