-- The executions and elapsed time of each statement on each server.
-- uses: statement_deltas
SELECT sql_id, server, sum(executions) AS runs, sum(elapsed_time) AS micros
FROM statement_deltas WHERE executions > 0 AND elapsed_time > 0
GROUP BY ALL
