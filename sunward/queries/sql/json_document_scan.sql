WITH objects AS (
    SELECT *, CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS doc
    FROM home_documents
), fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.city') = 'VARCHAR' THEN doc ->> '$.city' END AS city,
           CASE WHEN json_type(doc, '$.state') = 'VARCHAR' THEN doc ->> '$.state' END AS state,
           CASE WHEN json_type(doc, '$.state_abbreviation') = 'VARCHAR' THEN doc ->> '$.state_abbreviation' END
               AS state_abbreviation,
           CASE WHEN json_type(doc, '$.airport') = 'VARCHAR' THEN doc ->> '$.airport' END AS airport
    FROM objects
)
SELECT file_id, recipient, uploaded_at,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN airport IS NULL THEN 'no_airport' ELSE 'ok' END AS status,
       city, state, state_abbreviation, airport
FROM fields
