-- Stored cursor samples before and after a cut to seven days.
-- uses: timed_snapshots
WITH aged AS (
    SELECT *, coalesce(time < TIMESTAMP '2024-04-01 12:00:00', false) AS is_old
    FROM (SELECT DISTINCT * FROM sql_counters)
    LEFT JOIN timed_snapshots USING (server, dbid, instance_number, snap_id)
), counted AS (
    SELECT server, count(*) AS rows_before, count(*) FILTER (NOT is_old) AS young,
           count(DISTINCT (dbid, instance_number, startup_time,
                           sql_id, old_hash_value, address, text_subset))
               FILTER (is_old AND executions > 0) AS baselines
    FROM aged GROUP BY server
)
SELECT server, rows_before, young + baselines AS rows_after, baselines FROM counted
