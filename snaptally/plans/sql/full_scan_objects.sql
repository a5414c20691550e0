-- Objects scanned in full, and the disk reads of the statements that scan them.
-- uses: statement_deltas
WITH links AS (
    SELECT DISTINCT server, object_name, sql_id, plan_hash_value
    FROM plan_usage JOIN plan_steps USING (server, plan_hash_value)
    WHERE operation = 'FULL SCAN' AND object_name IS NOT NULL
), object_reads AS (
    SELECT server, object_name, sum(disk_reads) AS total
    FROM (SELECT DISTINCT server, object_name, sql_id FROM links)
    JOIN statement_deltas USING (server, sql_id)
    WHERE executions > 0 GROUP BY ALL
)
SELECT server, object_name, count(DISTINCT plan_hash_value) AS plans,
       count(DISTINCT sql_id) AS statements, coalesce(total, 0)::BIGINT AS disk_reads
FROM links LEFT JOIN object_reads USING (server, object_name)
GROUP BY ALL
