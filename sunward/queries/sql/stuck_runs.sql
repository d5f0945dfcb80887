SELECT run_id, deployment_id, name, state,
       date_diff('microsecond', coalesce(started_time, scheduled_time), TIMESTAMP '2025-06-30') / 1e6
           AS waiting_seconds,
       (
           SELECT max(completed_time)
           FROM run_log s
           WHERE s.deployment_id = r.deployment_id AND s.name = r.name AND s.state = 'SUCCEEDED'
       ) AS last_success_at
FROM run_log r
WHERE state IN ('SCHEDULED', 'EXECUTING') AND waiting_seconds > 3600
