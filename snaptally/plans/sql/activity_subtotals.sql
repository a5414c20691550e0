-- Database time for every subset of version, platform and class.
-- uses: event_activity
WITH described AS (
    SELECT server, coalesce(i.version, 'unknown') AS version,
           coalesce(i.platform_name, 'unknown') AS platform_name, wait_class, sessions, elapsed_s
    FROM event_activity
    JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
    LEFT JOIN (SELECT DISTINCT * FROM instances) i
        USING (server, dbid, instance_number, startup_time)
    WHERE status = 'Active'
)
SELECT version, platform_name, wait_class, sum(sessions * elapsed_s) / 3600 AS session_hours,
       count(DISTINCT server) AS servers
FROM described GROUP BY CUBE (version, platform_name, wait_class) HAVING count(*) > 0
