-- The growth of each wait counter within its run.
-- uses: timed_snapshots
SELECT server, dbid, instance_number, snap_id, event, wait_class, time,
       date_diff('second', lag(time) OVER w, time) AS span_s,
       CASE WHEN total_waits < lag(total_waits) OVER w THEN total_waits
            ELSE total_waits - lag(total_waits) OVER w END AS waits,
       CASE WHEN time_waited_micro < lag(time_waited_micro) OVER w THEN time_waited_micro
            ELSE time_waited_micro - lag(time_waited_micro) OVER w END AS waited_us,
       waited_us / nullif(waits, 0) / 1000 AS avg_wait_ms
FROM (SELECT DISTINCT * FROM wait_counters)
JOIN event_names USING (server, event_id)
JOIN timed_snapshots USING (server, dbid, instance_number, snap_id)
WINDOW w AS (PARTITION BY server, dbid, instance_number, startup_time, event ORDER BY snap_id)
QUALIFY row_number() OVER w > 1
