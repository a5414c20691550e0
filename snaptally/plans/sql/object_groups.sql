-- Objects connected by chains of shared plans.
WITH RECURSIVE uses AS (
    SELECT DISTINCT server, plan_hash_value, object_name FROM plan_steps
    WHERE object_name IS NOT NULL
), links AS (
    SELECT DISTINCT server, a.object_name, b.object_name AS other
    FROM uses a JOIN uses b USING (server, plan_hash_value)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.server, r.object_name, l.other
    FROM reached r JOIN links l ON l.server = r.server AND l.object_name = r.other
)
SELECT server, object_name, min(other) AS group_name, count(*) AS group_size
FROM reached GROUP BY ALL
