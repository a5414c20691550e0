-- The UTC time of every local time at which a server started or took a snapshot. A local time
-- that still reads right with the offset of the day before keeps that offset.
WITH local_times AS (
    SELECT server, snap_time AS local_time FROM snapshots
    UNION
    SELECT server, startup_time FROM instances
), zoned AS (
    SELECT server, local_time, coalesce(time_zone, 'UTC') AS zone_name
    FROM local_times LEFT JOIN servers USING (server)
), readings AS (
    SELECT *,
           timezone('UTC', timezone(zone_name, local_time)) AS plain,
           timezone('UTC', timezone(zone_name, local_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY
               AS as_yesterday
    FROM zoned
)
SELECT server, local_time,
       CASE WHEN timezone(zone_name, timezone('UTC', as_yesterday)) = local_time
            THEN as_yesterday ELSE plain END AS time
FROM readings
