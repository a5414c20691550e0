-- The startups of all instances.
SELECT DISTINCT server, dbid, instance_number, startup_time AS time,
       db_name, host_name, platform_name, instance_name, version
FROM instances
