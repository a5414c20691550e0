-- The kinds of step whose number differs between an old and a new plan.
-- uses: plan_changes
WITH kinds AS (
    SELECT server, plan_hash_value, coalesce(s.operation, '') AS operation,
           coalesce(s.object_name, '') AS object_name, count(DISTINCT step_id) AS steps
    FROM plan_steps s GROUP BY ALL
), switches AS (
    SELECT DISTINCT server, old_plan, new_plan FROM plan_changes
    WHERE (server, old_plan) IN (SELECT (server, plan_hash_value) FROM kinds)
      AND (server, new_plan) IN (SELECT (server, plan_hash_value) FROM kinds)
), sides AS (
    SELECT s.*, operation, object_name, steps AS in_old, 0 AS in_new
    FROM switches s JOIN kinds k ON k.server = s.server AND k.plan_hash_value = s.old_plan
    UNION ALL
    SELECT s.*, operation, object_name, 0, steps
    FROM switches s JOIN kinds k ON k.server = s.server AND k.plan_hash_value = s.new_plan
)
SELECT server, old_plan, new_plan, operation, object_name,
       sum(in_old)::BIGINT AS old_steps, sum(in_new)::BIGINT AS new_steps
FROM sides GROUP BY ALL HAVING sum(in_old) <> sum(in_new)
