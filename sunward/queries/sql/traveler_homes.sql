SELECT recipient, airport AS home_airport
FROM json_document_scan
WHERE status = 'ok' AND recipient IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recipient ORDER BY uploaded_at DESC, file_id DESC) = 1
