SELECT r.run_id, r.deployment_id, r.scheduled_time,
       CASE
           WHEN r.state <> 'SUCCEEDED' THEN 'not_refreshed'
           WHEN bool_or(n.state = 'SUCCEEDED') THEN 'notified'
           WHEN count(n.run_id) = 0 THEN 'notification_missing'
           ELSE 'notification_unsuccessful'
       END AS outcome,
       CASE WHEN outcome = 'notified'
           THEN date_diff('microsecond', r.scheduled_time, min(n.completed_time) FILTER (n.state = 'SUCCEEDED')) / 1e6
       END AS total_seconds
FROM run_log r
LEFT JOIN run_log n ON n.predecessor_run_id = r.run_id AND n.name = 'email_notification'
WHERE r.name = 'vacation_spots_update'
GROUP BY r.run_id, r.deployment_id, r.scheduled_time, r.state
