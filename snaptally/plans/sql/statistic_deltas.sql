-- The growth of each statistic within its run.
-- uses: timed_snapshots
SELECT server, dbid, instance_number, snap_id, name, time,
       date_diff('second', lag(time) OVER w, time) AS span_s,
       CASE WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END AS delta,
       CASE WHEN span_s > 0 THEN delta / span_s END AS per_second
FROM (SELECT DISTINCT * FROM stat_counters)
JOIN timed_snapshots USING (server, dbid, instance_number, snap_id)
WINDOW w AS (PARTITION BY server, dbid, instance_number, startup_time, name ORDER BY snap_id)
QUALIFY row_number() OVER w > 1
