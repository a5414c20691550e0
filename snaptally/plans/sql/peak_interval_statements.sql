-- The five costliest statements at each instance's daily peak.
-- uses: loads, statement_deltas
WITH peaks AS (
    SELECT server, dbid, instance_number, time::DATE AS day, snap_id, sessions
    FROM loads
    QUALIFY row_number() OVER (PARTITION BY server, dbid, instance_number, time::DATE
                               ORDER BY sessions DESC, snap_id) = 1
), sums AS (
    SELECT p.*, sql_id, sum(executions)::BIGINT AS runs, sum(elapsed_time)::BIGINT AS elapsed_us
    FROM peaks p JOIN statement_deltas USING (server, dbid, instance_number, snap_id)
    WHERE executions > 0 AND elapsed_time > 0 GROUP BY ALL
)
SELECT server, dbid, instance_number, day,
       (row_number() OVER (PARTITION BY server, dbid, instance_number, day
                           ORDER BY elapsed_us DESC, sql_id))::INT AS rank,
       snap_id, sessions, sql_id, runs AS executions, elapsed_us
FROM sums QUALIFY rank <= 5
