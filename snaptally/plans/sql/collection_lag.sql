-- How long after their snapshot the distinct rows of each polled table arrived.
-- uses: timed_snapshots
WITH arrivals AS (
    SELECT DISTINCT *, 'snapshots' AS dataset FROM snapshots
    UNION ALL BY NAME SELECT DISTINCT *, 'wait_counters' AS dataset FROM wait_counters
    UNION ALL BY NAME SELECT DISTINCT *, 'stat_counters' AS dataset FROM stat_counters
    UNION ALL BY NAME SELECT DISTINCT *, 'sql_counters' AS dataset FROM sql_counters
    UNION ALL BY NAME SELECT DISTINCT *, 'plan_usage' AS dataset FROM plan_usage
), lags AS (
    SELECT server, dataset, date_diff('second', time, collected_at) AS lag_s
    FROM arrivals LEFT JOIN timed_snapshots USING (server, dbid, instance_number, snap_id)
)
SELECT server, dataset, count(*) AS samples, count(*) FILTER (lag_s > 3600) AS late,
       count(*) - count(lag_s) AS orphans, avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM lags GROUP BY ALL
