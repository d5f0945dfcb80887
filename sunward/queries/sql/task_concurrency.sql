WITH runs AS (
    SELECT *, coalesce(completed_time, if(state = 'EXECUTING', TIMESTAMP '2025-06-30', NULL)) AS ended
    FROM run_log
    WHERE started_time < ended
), moments AS (
    SELECT DISTINCT environment,
           unnest(list_append(range(date_trunc('hour', started_time), ended, INTERVAL 1 HOUR), started_time)) AS moment
    FROM runs
), levels AS (
    SELECT m.environment, moment, count(*) AS running, count(*) FILTER (started_time = moment) AS starting
    FROM moments m
    JOIN runs r ON r.environment = m.environment AND started_time <= moment AND moment < ended
    GROUP BY ALL
)
SELECT environment, date_trunc('hour', moment) AS hour, sum(starting)::BIGINT AS n_started, max(running) AS peak_running
FROM levels
GROUP BY ALL
