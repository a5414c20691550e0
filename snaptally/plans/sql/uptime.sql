-- Days between the startups of each connected instance.
-- uses: instance_history, utc_times
SELECT h.server, startup_time, time,
       date_diff('second', time, coalesce(lead(time) OVER w, TIMESTAMP '2024-04-09')) / 86400
           AS uptime_days,
       lead(time) OVER w IS NULL AS is_current
FROM instance_history h JOIN utc_times u ON u.server = h.server AND u.local_time = h.startup_time
WINDOW w AS (PARTITION BY h.server ORDER BY startup_time)
