SELECT run_id, row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC)::INT AS position, * EXCLUDE (run_id)
FROM run_log
WHERE scheduled_time >= TIMESTAMP '2025-06-29'
QUALIFY position <= 100
