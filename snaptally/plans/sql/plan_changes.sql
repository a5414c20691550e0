-- Where the plan in force differs from the one before.
-- uses: plans_in_force
SELECT server, dbid, instance_number, snap_id, sql_id, lag(snap_id) OVER w AS previous_snap_id,
       lag(plan_hash_value) OVER w AS old_plan, plan_hash_value AS new_plan,
       row_number() OVER (PARTITION BY server, dbid, instance_number, sql_id, plan_hash_value
                          ORDER BY snap_id) > 1 AS seen_before
FROM plans_in_force
WINDOW w AS (PARTITION BY server, dbid, instance_number, sql_id ORDER BY snap_id)
QUALIFY old_plan <> new_plan
