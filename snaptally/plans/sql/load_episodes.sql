-- Stretches of loads above four sessions.
-- uses: loads
WITH numbered AS (
    SELECT *, count(*) FILTER (sessions <= 4)
                  OVER (PARTITION BY server, dbid, instance_number, startup_time ORDER BY snap_id)
                  AS calm_loads_so_far
    FROM loads
)
SELECT server, dbid, instance_number, min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id,
       count(*) AS intervals, first(time - to_seconds(span_s) ORDER BY snap_id) AS start_time,
       last(time ORDER BY snap_id) AS end_time, max(sessions) AS peak_sessions,
       sum(delta) / 100 / sum(span_s) AS mean_sessions
FROM numbered WHERE sessions > 4
GROUP BY server, dbid, instance_number, startup_time, calm_loads_so_far
