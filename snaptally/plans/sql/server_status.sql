-- Each registered server's latest run, or its error.
-- uses: instance_history
WITH latest_runs AS (
    SELECT * FROM instance_history
    QUALIFY startup_time = max(startup_time) OVER (PARTITION BY server)
)
SELECT s.server, version, platform_name AS platform, instance_name, db_name, host_name,
       startup_time, coalesce(s.error_message, '') AS error_message
FROM servers s
LEFT JOIN latest_runs r ON r.server = s.server AND coalesce(s.error_message, '') = ''
