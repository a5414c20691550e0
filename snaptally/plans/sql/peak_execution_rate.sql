-- The highest recent execution rate per command, and its band.
-- uses: execution_rate
SELECT server, command_name, max(exec_per_s) AS peak_exec_per_s,
       CASE WHEN max(exec_per_s) >= 1000 THEN 3 WHEN max(exec_per_s) >= 200 THEN 2
            WHEN max(exec_per_s) >= 50 THEN 1 ELSE 0 END AS band
FROM execution_rate GROUP BY server, command_name
