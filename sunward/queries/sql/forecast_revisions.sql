WITH pairs AS (
    SELECT (valid_date - issued_at::DATE)::INT AS lead_days, max(temperature) AS earlier,
           lead(max(temperature)) OVER (PARTITION BY postal_code, valid_date ORDER BY issued_at) AS later
    FROM us_forecasts
    WHERE postal_code IS NOT NULL AND temperature IS NOT NULL
    GROUP BY postal_code, valid_date, issued_at
)
SELECT lead_days, count(*) AS n_pairs,
       avg(abs(later - earlier)) AS mean_abs_change_f, max(abs(later - earlier)) AS max_abs_change_f,
       count(*) FILTER (least(earlier, later) < 70 AND greatest(earlier, later) >= 70) AS n_crossings
FROM pairs
WHERE later IS NOT NULL
GROUP BY ALL
