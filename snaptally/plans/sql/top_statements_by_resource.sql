-- Each server's top 100 of the last 24 hours for each of five resources.
-- uses: statement_deltas
WITH recent AS (
    SELECT * FROM statement_deltas
    WHERE executions > 0
      AND time BETWEEN TIMESTAMP '2024-04-07 12:00:00' AND TIMESTAMP '2024-04-08 12:00:00'
), totals AS (
    SELECT server, resource, sql_id, sum(amount)::BIGINT AS total
    FROM (UNPIVOT recent ON cpu_time, buffer_gets, disk_reads, executions, parse_calls
          INTO NAME resource VALUE amount)
    GROUP BY ALL HAVING sum(amount) > 0
)
SELECT server, resource,
       (row_number() OVER (PARTITION BY server, resource ORDER BY total DESC, sql_id))::INT AS rank,
       sql_id, total, total / sum(total) OVER (PARTITION BY server, resource) AS share
FROM totals QUALIFY rank <= 100
