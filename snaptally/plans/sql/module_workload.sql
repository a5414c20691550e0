-- Daily work per server and calling program.
-- uses: statement_deltas
SELECT server, time::DATE AS day, coalesce(d.module, 'unknown') AS module,
       count(DISTINCT sql_id) AS statements, sum(d.executions)::BIGINT AS executions,
       sum(d.buffer_gets)::BIGINT AS buffer_gets, sum(d.disk_reads)::BIGINT AS disk_reads,
       sum(cpu_time) / 1000000 AS cpu_s, sum(elapsed_time) / 1000000 AS busy_s
FROM statement_deltas d WHERE d.executions > 0 GROUP BY ALL
