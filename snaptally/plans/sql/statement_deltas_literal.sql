-- The growth of the 16 counters without corrections for restarts and reloads.
-- uses: timed_snapshots
WITH kept_intervals AS (
    SELECT server, dbid, instance_number, snap_id, time, db_name, host_name,
           date_diff('second', lag(snap_time) OVER w, snap_time) AS elapsed_s
    FROM timed_snapshots
    JOIN (SELECT DISTINCT * FROM instances) USING (server, dbid, instance_number, startup_time)
    WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
    QUALIFY lag(snap_time) OVER w > startup_time AND elapsed_s > 0
), paired AS (
    SELECT *, lag(c) OVER (PARTITION BY server, dbid, instance_number,
                                        sql_id, old_hash_value, address, text_subset
                           ORDER BY snap_id) AS earlier
    FROM (SELECT DISTINCT * FROM sql_counters WHERE executions > 0) c
    JOIN kept_intervals USING (server, dbid, instance_number, snap_id)
)
SELECT server, dbid, instance_number, snap_id, sql_id, old_hash_value, address, time, elapsed_s,
       db_name, host_name, coalesce(n.command_name, 'unknown') AS command_name, text_subset, module,
       executions - coalesce(earlier.executions, 0) AS executions,
       sorts - coalesce(earlier.sorts, 0) AS sorts,
       fetches - coalesce(earlier.fetches, 0) AS fetches,
       px_servers_executions - coalesce(earlier.px_servers_executions, 0) AS px_servers_executions,
       end_of_fetch_count - coalesce(earlier.end_of_fetch_count, 0) AS end_of_fetch_count,
       loads - coalesce(earlier.loads, 0) AS loads,
       invalidations - coalesce(earlier.invalidations, 0) AS invalidations,
       parse_calls - coalesce(earlier.parse_calls, 0) AS parse_calls,
       disk_reads - coalesce(earlier.disk_reads, 0) AS disk_reads,
       direct_writes - coalesce(earlier.direct_writes, 0) AS direct_writes,
       buffer_gets - coalesce(earlier.buffer_gets, 0) AS buffer_gets,
       plsql_exec_time - coalesce(earlier.plsql_exec_time, 0) AS plsql_exec_time,
       java_exec_time - coalesce(earlier.java_exec_time, 0) AS java_exec_time,
       rows_processed - coalesce(earlier.rows_processed, 0) AS rows_processed,
       cpu_time - coalesce(earlier.cpu_time, 0) AS cpu_time,
       elapsed_time - coalesce(earlier.elapsed_time, 0) AS elapsed_time
FROM paired LEFT JOIN command_names n USING (server, command_type)
