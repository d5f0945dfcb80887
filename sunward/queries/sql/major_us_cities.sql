SELECT geo_id, geo_name, max(population) AS total_population
FROM geo_index
JOIN recent_populations USING (geo_id)
WHERE level = 'City' AND geo_id IN (SELECT geo_id FROM us_children)
GROUP BY ALL
HAVING total_population > 100000
