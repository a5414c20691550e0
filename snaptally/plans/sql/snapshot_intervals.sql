-- The interval that each snapshot closes.
-- uses: timed_snapshots
SELECT server, dbid, instance_number, snap_id, time,
       lag(snap_id) OVER w AS previous_snap_id,
       date_diff('second', lag(snap_time) OVER w, snap_time) AS local_elapsed_s,
       CASE WHEN lag(snap_time) OVER w > startup_time
            THEN date_diff('second', lag(time) OVER w, time) END AS elapsed_s,
       coalesce(elapsed_s > 0, false) AS valid
FROM timed_snapshots
WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
