SELECT *, 'options: ' || count_if(offered) OVER () AS message
FROM (
    SELECT *, (punctual_pct >= 50 AND avg_temperature_air_f >= 70
               AND korean_restaurant_cnt > 0 AND zoo_cnt + aquarium_cnt > 0) IS TRUE AS offered
    FROM vacation_spots_with_attractions
)
