SELECT 'prod' AS environment, 1 AS retention_days, * FROM vacation_spots
UNION ALL BY NAME
SELECT 'dev' AS environment, 0 AS retention_days, * FROM vacation_spots_with_attractions
