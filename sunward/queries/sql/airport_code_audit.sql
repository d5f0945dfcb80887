WITH mentions AS (
    SELECT 'emissions' AS source, unnest([departure_airport, arrival_airport]) AS code FROM emissions
    UNION ALL
    SELECT 'flight_status', unnest([departure_airport, arrival_airport]) FROM status_messages
)
SELECT source,
       CASE
           WHEN coalesce(trim(code, ' '), '') = '' THEN 'missing'
           WHEN upper(trim(code, ' ')) NOT IN (SELECT iata FROM airport_lookup) THEN 'unlisted'
           WHEN code = upper(trim(code, ' ')) THEN 'clean'
           ELSE 'repairable'
       END AS condition,
       count(DISTINCT [code]) AS n_spellings, count(*) AS n_mentions
FROM mentions
GROUP BY source, condition
