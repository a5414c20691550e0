-- Each step's path from its root, and the work beneath it.
WITH RECURSIVE steps AS (
    SELECT DISTINCT * FROM plan_steps
), walked AS (
    SELECT s.*, [s.step_id] AS lineage, coalesce(s.operation, '?') AS path
    FROM steps s ANTI JOIN steps p
      ON p.server = s.server AND p.plan_hash_value = s.plan_hash_value AND p.step_id = s.parent_id
    UNION ALL
    SELECT s.*, list_append(p.lineage, s.step_id), p.path || ' > ' || coalesce(s.operation, '?')
    FROM steps s JOIN walked p
      ON p.server = s.server AND p.plan_hash_value = s.plan_hash_value AND p.step_id = s.parent_id
)
SELECT server, plan_hash_value, w.step_id, w.lineage[1] AS root_step_id, w.path,
       count(*) AS subtree_steps, count(*) FILTER (below.operation = 'FULL SCAN') AS full_scans,
       (w.cost - coalesce(sum(below.cost) FILTER (below.parent_id = w.step_id), 0))::BIGINT
           AS own_cost
FROM walked w JOIN walked below USING (server, plan_hash_value)
WHERE list_contains(below.lineage, w.step_id)
GROUP BY server, plan_hash_value, w.step_id, w.lineage, w.path, w.cost
