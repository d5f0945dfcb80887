SELECT run_id, date_diff('second', TIMESTAMP '2025-06-30', date_trunc('second', scheduled_time)) AS next_run,
       scheduled_time, name, state
FROM run_log
WHERE state = 'SCHEDULED'
