-- Every counter that is below its last known value in the same run. UNPIVOT leaves out nulls.
-- uses: timed_snapshots
WITH known AS (
    SELECT DISTINCT *, 'wait' AS kind, event AS name
    FROM (UNPIVOT wait_counters ON total_waits, time_waited_micro INTO NAME counter VALUE value)
    UNION ALL BY NAME
    SELECT DISTINCT *, 'statistic' AS kind, 'value' AS counter
    FROM stat_counters WHERE value IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT *, 'statement' AS kind, sql_id AS name
    FROM (UNPIVOT sql_counters
          ON executions, sorts, fetches, px_servers_executions, end_of_fetch_count, loads,
             invalidations, parse_calls, disk_reads, direct_writes, buffer_gets, plsql_exec_time,
             java_exec_time, rows_processed, cpu_time, elapsed_time
          INTO NAME counter VALUE value)
)
SELECT server, dbid, instance_number, snap_id, kind, name, old_hash_value, address, counter, time,
       lag(snap_id) OVER w AS previous_snap_id,
       date_diff('second', lag(time) OVER w, time) AS span_s,
       lag(value) OVER w AS previous_value, value
FROM known JOIN timed_snapshots USING (server, dbid, instance_number, snap_id)
WINDOW w AS (PARTITION BY server, dbid, instance_number, startup_time,
                          kind, name, old_hash_value, address, text_subset, counter
             ORDER BY snap_id)
QUALIFY value < previous_value
