-- The last record of each code in each branch's airport list.
SELECT split_part(path, '/', 1) AS branch, record[4] AS iata, record[2] AS city, record[3] AS country,
       try_cast(record[6] AS DOUBLE) AS latitude, try_cast(record[7] AS DOUBLE) AS longitude
FROM (
    SELECT path, unnest(records) AS record, generate_subscripts(records, 1) AS line
    FROM (SELECT path, from_json(content, '[["VARCHAR"]]') AS records FROM stage_files WHERE path LIKE '%/airport_list.json')
)
WHERE record[4] IS NOT NULL
QUALIFY line = max(line) OVER (PARTITION BY path, record[4])
