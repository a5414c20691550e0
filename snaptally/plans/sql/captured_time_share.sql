-- The part of daily database time that captured statements explain.
-- uses: daily_db_time, statement_deltas
WITH captured AS (
    SELECT server, dbid, instance_number, time::DATE AS day, sum(elapsed_time) AS micros
    FROM statement_deltas WHERE executions > 0 GROUP BY ALL
)
SELECT server, dbid, instance_number, day, db_time_s, coalesce(micros, 0) / 1000000 AS statement_s,
       statement_s / nullif(db_time_s, 0) AS share
FROM daily_db_time LEFT JOIN captured USING (server, dbid, instance_number, day)
