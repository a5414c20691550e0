-- The plan that each statement followed last at each snapshot.
SELECT server, dbid, instance_number, snap_id, sql_id, plan_hash_value
FROM plan_usage
QUALIFY row_number() OVER (PARTITION BY server, dbid, instance_number, snap_id, sql_id
                           ORDER BY last_active_time DESC NULLS LAST, plan_hash_value DESC) = 1
