-- The growth of the 16 counters per cursor and valid interval. "carried" is 0 after a reload.
-- uses: snapshot_intervals
WITH paired AS (
    SELECT c.*, db_name, host_name, lag(c) OVER w AS earlier,
           CASE WHEN executions < lag(executions) OVER w OR elapsed_time < lag(elapsed_time) OVER w
                THEN 0 ELSE 1 END AS carried
    FROM (SELECT DISTINCT * FROM sql_counters WHERE executions > 0) c
    JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
    JOIN (SELECT DISTINCT * FROM instances) USING (server, dbid, instance_number, startup_time)
    WINDOW w AS (PARTITION BY server, dbid, instance_number, startup_time,
                              sql_id, old_hash_value, address, text_subset
                 ORDER BY snap_id)
)
SELECT server, dbid, instance_number, snap_id, sql_id, old_hash_value, address, time, elapsed_s,
       db_name, host_name, coalesce(n.command_name, 'unknown') AS command_name, text_subset, module,
       executions - carried * coalesce(earlier.executions, 0) AS executions,
       sorts - carried * coalesce(earlier.sorts, 0) AS sorts,
       fetches - carried * coalesce(earlier.fetches, 0) AS fetches,
       px_servers_executions - carried * coalesce(earlier.px_servers_executions, 0)
           AS px_servers_executions,
       end_of_fetch_count - carried * coalesce(earlier.end_of_fetch_count, 0) AS end_of_fetch_count,
       loads - carried * coalesce(earlier.loads, 0) AS loads,
       invalidations - carried * coalesce(earlier.invalidations, 0) AS invalidations,
       parse_calls - carried * coalesce(earlier.parse_calls, 0) AS parse_calls,
       disk_reads - carried * coalesce(earlier.disk_reads, 0) AS disk_reads,
       direct_writes - carried * coalesce(earlier.direct_writes, 0) AS direct_writes,
       buffer_gets - carried * coalesce(earlier.buffer_gets, 0) AS buffer_gets,
       plsql_exec_time - carried * coalesce(earlier.plsql_exec_time, 0) AS plsql_exec_time,
       java_exec_time - carried * coalesce(earlier.java_exec_time, 0) AS java_exec_time,
       rows_processed - carried * coalesce(earlier.rows_processed, 0) AS rows_processed,
       cpu_time - carried * coalesce(earlier.cpu_time, 0) AS cpu_time,
       elapsed_time - carried * coalesce(earlier.elapsed_time, 0) AS elapsed_time
FROM paired
JOIN snapshot_intervals USING (server, dbid, instance_number, snap_id)
LEFT JOIN command_names n USING (server, command_type)
WHERE valid
