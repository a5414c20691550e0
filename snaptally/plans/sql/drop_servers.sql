-- Stored rows before and after failing and unregistered servers are retired.
WITH stored_rows AS (
    SELECT server, 'servers' AS dataset FROM servers
    UNION ALL SELECT server, 'snapshots' FROM (SELECT DISTINCT * FROM snapshots)
    UNION ALL SELECT server, 'wait_counters' FROM (SELECT DISTINCT * FROM wait_counters)
    UNION ALL SELECT server, 'stat_counters' FROM (SELECT DISTINCT * FROM stat_counters)
), counted AS (
    SELECT server, dataset, count(*) AS rows_before,
           server NOT IN (SELECT server FROM servers WHERE coalesce(error_message, '') = '')
               AS dropped
    FROM stored_rows GROUP BY server, dataset
)
SELECT server, dataset, rows_before, CASE WHEN dropped THEN 0 ELSE rows_before END AS rows_after,
       dropped
FROM counted
