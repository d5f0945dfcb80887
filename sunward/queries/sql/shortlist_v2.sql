SELECT *
FROM vacation_spots_upgrade
WHERE punctual_pct >= 50 AND avg_temperature_air_f >= 70 AND korean_restaurant_cnt > 0 AND zoo_cnt + aquarium_cnt > 0
