-- Activity of known runs in local time.
-- uses: event_activity
SELECT server, dbid, instance_number, snap_id, snap_time AS time, db_name, host_name,
       wait_class, event, status, sessions
FROM event_activity
JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
JOIN (SELECT DISTINCT * FROM instances) USING (server, dbid, instance_number, startup_time)
