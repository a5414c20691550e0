-- The runs of each server's connected instance.
SELECT DISTINCT server, dbid, instance_number, startup_time,
       version, platform_name, instance_name, db_name, host_name
FROM instances JOIN current_instance USING (server, dbid, instance_number)
