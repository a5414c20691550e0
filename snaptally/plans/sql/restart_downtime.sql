-- The time from a run's last snapshot to the next startup.
-- uses: utc_times
WITH restarts AS (
    SELECT server, dbid, instance_number, startup_time,
           lag(startup_time) OVER (PARTITION BY server, dbid, instance_number ORDER BY startup_time)
               AS previous_startup
    FROM (SELECT DISTINCT * FROM instances)
    QUALIFY previous_startup IS NOT NULL
), bounded AS (
    SELECT *, (SELECT max(snap_time) FROM snapshots s
               WHERE (s.server, s.dbid, s.instance_number, s.startup_time)
                   = (r.server, r.dbid, r.instance_number, r.previous_startup)) AS last_seen
    FROM restarts r
)
SELECT b.*, date_diff('second', seen.time, started.time) AS max_downtime_s
FROM bounded b
JOIN utc_times started ON started.server = b.server AND started.local_time = b.startup_time
LEFT JOIN utc_times seen ON seen.server = b.server AND seen.local_time = b.last_seen
