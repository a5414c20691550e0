-- Stretches of runs with the same version, platform and host.
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY server, dbid, instance_number ORDER BY startup_time)
           - row_number() OVER (PARTITION BY server, dbid, instance_number,
                                             version, platform_name, host_name
                                ORDER BY startup_time) AS stretch
    FROM (SELECT DISTINCT * FROM instances)
)
SELECT server, dbid, instance_number, min(startup_time) AS valid_from,
       lead(min(startup_time))
           OVER (PARTITION BY server, dbid, instance_number ORDER BY min(startup_time)) AS valid_to,
       version, platform_name, host_name, count(*) AS runs
FROM numbered
GROUP BY server, dbid, instance_number, version, platform_name, host_name, stretch
