-- The last 24 hours against the 24 before.
-- uses: statement_deltas
WITH periods AS (
    SELECT server, sql_id, time > TIMESTAMP '2024-04-07 12:00:00' AS is_later,
           sum(executions)::BIGINT AS runs, sum(elapsed_time)::BIGINT AS micros
    FROM statement_deltas
    WHERE executions > 0
      AND time > TIMESTAMP '2024-04-06 12:00:00' AND time <= TIMESTAMP '2024-04-08 12:00:00'
    GROUP BY ALL
)
SELECT server, sql_id,
       coalesce(earlier.runs, 0) AS executions_before, coalesce(later.runs, 0) AS executions_after,
       coalesce(earlier.micros, 0) AS elapsed_us_before,
       coalesce(later.micros, 0) AS elapsed_us_after,
       elapsed_us_after - elapsed_us_before AS elapsed_us_change,
       CASE WHEN earlier.runs IS NULL THEN 'new' WHEN later.runs IS NULL THEN 'gone'
            ELSE 'both' END AS presence
FROM (SELECT * FROM periods WHERE NOT is_later) earlier
FULL JOIN (SELECT * FROM periods WHERE is_later) later USING (server, sql_id)
