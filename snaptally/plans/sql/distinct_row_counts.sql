-- The number of distinct rows that each registered server has in each raw table.
WITH counts AS (
    SELECT server,
        (SELECT count(DISTINCT t) FROM current_instance t WHERE t.server = s.server)
            AS current_instance,
        (SELECT count(DISTINCT t) FROM instances t WHERE t.server = s.server) AS instances,
        (SELECT count(DISTINCT t) FROM snapshots t WHERE t.server = s.server) AS snapshots,
        (SELECT count(DISTINCT t) FROM event_names t WHERE t.server = s.server) AS event_names,
        (SELECT count(DISTINCT t) FROM wait_counters t WHERE t.server = s.server) AS wait_counters,
        (SELECT count(DISTINCT t) FROM stat_counters t WHERE t.server = s.server) AS stat_counters,
        (SELECT count(DISTINCT t) FROM sql_counters t WHERE t.server = s.server) AS sql_counters,
        (SELECT count(DISTINCT t) FROM command_names t WHERE t.server = s.server) AS command_names,
        (SELECT count(DISTINCT t) FROM text_pieces t WHERE t.server = s.server) AS text_pieces,
        (SELECT count(DISTINCT t) FROM plan_usage t WHERE t.server = s.server) AS plan_usage,
        (SELECT count(DISTINCT t) FROM plan_steps t WHERE t.server = s.server) AS plan_steps
    FROM servers s
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (server)) INTO NAME dataset VALUE row_count)
