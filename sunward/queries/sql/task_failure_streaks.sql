WITH ended AS (
    SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER task AS successes, lead(scheduled_time) OVER task AS next_time
    FROM run_log
    WHERE state IN ('SUCCEEDED', 'FAILED')
    WINDOW task AS (PARTITION BY deployment_id, name ORDER BY scheduled_time, run_id)
)
SELECT first(run_id ORDER BY scheduled_time, run_id) AS first_run_id, deployment_id, name,
       min(scheduled_time) AS first_failed_at, max(scheduled_time) AS last_failed_at, count(*) AS n_failures,
       last(next_time ORDER BY scheduled_time, run_id) AS recovered_at
FROM ended
WHERE state = 'FAILED'
GROUP BY deployment_id, name, successes
