-- Intervals over one and a half times an instance's median spacing.
-- uses: timed_snapshots
WITH gaps AS (
    SELECT server, dbid, instance_number, snap_id, lag(time) OVER w AS gap_start, time AS gap_end,
           date_diff('second', lag(time) OVER w, time) AS gap_s,
           startup_time <> lag(startup_time) OVER w AS restarted
    FROM timed_snapshots
    WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), usual AS (
    SELECT server, dbid, instance_number, median(gap_s::DOUBLE) AS usual_s
    FROM gaps WHERE gap_s > 0 GROUP BY ALL
)
SELECT server, dbid, instance_number, snap_id, gap_start, gap_end, gap_s, usual_s, restarted
FROM gaps JOIN usual USING (server, dbid, instance_number)
WHERE gap_s > 1.5 * usual_s
