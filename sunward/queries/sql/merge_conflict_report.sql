SELECT flight_id,
       count(*) FILTER (NOT later) AS n_target_rows,
       count(*) FILTER (later) AS n_source_rows,
       count(DISTINCT estimate_id) FILTER (later) AS n_source_versions
FROM (SELECT *, received_at >= TIMESTAMP '2025-06-16' AS later FROM emissions WHERE flight_id IS NOT NULL)
GROUP BY flight_id
HAVING n_target_rows > 0 AND n_source_rows > 1
