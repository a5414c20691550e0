-- The time per execution of each plan of statements that had several.
-- uses: statement_deltas, plans_in_force
WITH per_plan AS (
    SELECT server, sql_id, plan_hash_value, sum(d.executions)::BIGINT AS executions,
           sum(elapsed_time) / 1000 / sum(d.executions) AS ms_per_exec
    FROM statement_deltas d
    ASOF JOIN plans_in_force USING (server, dbid, instance_number, sql_id, snap_id)
    WHERE d.executions > 0 AND elapsed_time > 0
    GROUP BY ALL
)
SELECT *, ms_per_exec / min(ms_per_exec) OVER w AS slowdown
FROM per_plan
WINDOW w AS (PARTITION BY server, sql_id)
QUALIFY count(*) OVER w >= 2
