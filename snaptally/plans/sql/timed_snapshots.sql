-- Each snapshot once, with its UTC time.
-- uses: utc_times
SELECT DISTINCT s.server, dbid, instance_number, snap_id, startup_time, snap_time, u.time
FROM snapshots s JOIN utc_times u ON u.server = s.server AND u.local_time = s.snap_time
