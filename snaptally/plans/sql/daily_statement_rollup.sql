-- All counters per server, day and statement.
-- uses: statement_deltas
SELECT server, time::DATE AS day, sql_id, count(*) AS samples,
       count(DISTINCT (dbid, instance_number, address)) AS cursors,
       sum(executions)::BIGINT AS executions,
       sum(sorts)::BIGINT AS sorts,
       sum(fetches)::BIGINT AS fetches,
       sum(px_servers_executions)::BIGINT AS px_servers_executions,
       sum(end_of_fetch_count)::BIGINT AS end_of_fetch_count,
       sum(loads)::BIGINT AS loads,
       sum(invalidations)::BIGINT AS invalidations,
       sum(parse_calls)::BIGINT AS parse_calls,
       sum(disk_reads)::BIGINT AS disk_reads,
       sum(direct_writes)::BIGINT AS direct_writes,
       sum(buffer_gets)::BIGINT AS buffer_gets,
       sum(plsql_exec_time)::BIGINT AS plsql_exec_time,
       sum(java_exec_time)::BIGINT AS java_exec_time,
       sum(rows_processed)::BIGINT AS rows_processed,
       sum(cpu_time)::BIGINT AS cpu_time,
       sum(elapsed_time)::BIGINT AS elapsed_time
FROM statement_deltas GROUP BY ALL
