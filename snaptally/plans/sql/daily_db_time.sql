-- The database time of each instance per UTC day.
-- uses: statistic_deltas
SELECT server, dbid, instance_number, time::DATE AS day, sum(delta) / 100 AS db_time_s
FROM statistic_deltas WHERE name = 'DB time' AND delta IS NOT NULL
GROUP BY ALL
