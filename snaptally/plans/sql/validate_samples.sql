-- Distinct samples and their surplus copies per verdict.
WITH samples AS (
    SELECT server, dbid, instance_number, snap_id, 'snapshots' AS dataset, '' AS item,
           NULL::BIGINT AS event_id, false AS lacks_value
    FROM snapshots
    UNION ALL
    SELECT server, dbid, instance_number, snap_id, 'wait_counters', event,
           event_id, time_waited_micro IS NULL
    FROM wait_counters
    UNION ALL
    SELECT server, dbid, instance_number, snap_id, 'stat_counters', name, NULL, value IS NULL
    FROM stat_counters
    UNION ALL
    SELECT server, dbid, instance_number, snap_id, 'sql_counters',
           concat_ws(chr(0), sql_id, old_hash_value, address),
           NULL, executions IS NULL OR elapsed_time IS NULL
    FROM sql_counters
), classified AS (
    SELECT server, dataset, dbid, instance_number, snap_id, item,
           CASE WHEN server NOT IN (SELECT server FROM servers) THEN 'unregistered'
                WHEN snap_time IS NULL THEN 'no_snapshot'
                WHEN has_run IS NULL THEN 'no_run'
                WHEN dataset = 'wait_counters' AND wait_class IS NULL THEN 'unknown_event'
                WHEN lacks_value THEN 'null_value'
                ELSE 'ok' END AS verdict
    FROM samples
    LEFT JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
    LEFT JOIN (SELECT DISTINCT *, true AS has_run FROM instances)
        USING (server, dbid, instance_number, startup_time)
    LEFT JOIN event_names USING (server, event_id)
)
SELECT server, dataset, verdict,
       count(DISTINCT (dbid, instance_number, snap_id, item)) AS samples,
       count(*) - count(DISTINCT (dbid, instance_number, snap_id, item)) AS repeats
FROM classified GROUP BY ALL
