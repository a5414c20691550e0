-- Daily CPU and database time per machine.
-- uses: statistic_deltas
SELECT host_name, time::DATE AS day, count(DISTINCT (server, dbid, instance_number)) AS instances,
       coalesce(sum(delta) FILTER (name <> 'DB time'), 0) / 100 AS cpu_s,
       coalesce(sum(delta) FILTER (name = 'DB time'), 0) / 100 AS db_time_s
FROM statistic_deltas
JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
JOIN (SELECT DISTINCT * FROM instances) USING (server, dbid, instance_number, startup_time)
WHERE name IN ('CPU used by this session', 'DB time')
  AND delta IS NOT NULL AND host_name IS NOT NULL
GROUP BY ALL
