SELECT recipient, home_airport,
       count(position)::INT AS n_options,
       CASE WHEN n_options = 0 THEN 'no_results' ELSE 'recommendation' END AS kind,
       coalesce('Go to ' || arg_min(city, position),
                'The query did not return any results. Consider adjusting your filters.') AS body
FROM traveler_homes
LEFT JOIN origin_top_destinations ON departure_airport = home_airport
GROUP BY recipient, home_airport
