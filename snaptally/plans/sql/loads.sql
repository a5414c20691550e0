-- The active sessions of each instance per interval.
-- uses: statistic_deltas
SELECT d.*, startup_time, per_second / 100 AS sessions
FROM statistic_deltas d
JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
WHERE name = 'DB time' AND per_second IS NOT NULL
