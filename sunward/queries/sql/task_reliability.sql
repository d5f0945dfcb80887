SELECT environment, name, scheduled_time::DATE AS run_date,
       count(*) AS n_runs,
       count(DISTINCT deployment_id) AS n_deployments,
       avg((state = 'FAILED')::INT) * 100 AS failed_pct,
       avg(date_diff('microsecond', scheduled_time, started_time) / 1e6) AS mean_wait_seconds,
       median(date_diff('microsecond', started_time, completed_time) / 1e6) AS median_seconds,
       max(date_diff('microsecond', started_time, completed_time) / 1e6) AS max_seconds
FROM run_log
WHERE state IN ('SUCCEEDED', 'FAILED')
GROUP BY ALL
