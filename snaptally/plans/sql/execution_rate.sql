-- Recent executions per second, rounded with halves up.
-- uses: statement_deltas
SELECT server, time, command_name,
       ((2 * sum(executions) + max(elapsed_s)) // (2 * max(elapsed_s)))::BIGINT AS exec_per_s
FROM statement_deltas
WHERE executions > 0
  AND time > TIMESTAMP '2024-04-07 00:00:00' AND time <= TIMESTAMP '2024-04-08 12:00:00'
GROUP BY ALL HAVING sum(executions) > max(elapsed_s)
