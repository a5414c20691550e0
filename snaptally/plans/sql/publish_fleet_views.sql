-- The rows of each registered server in each published view.
-- uses: instance_history, all_instances, event_activity, event_activity_by_host
-- uses: statement_deltas, statement_plans, statement_text_pieces
WITH counts AS (
    SELECT server,
        (SELECT count(*) FROM instance_history v WHERE v.server = s.server) AS instance_history,
        (SELECT count(*) FROM all_instances v WHERE v.server = s.server) AS all_instances,
        (SELECT count(*) FROM event_activity v WHERE v.server = s.server) AS event_activity,
        (SELECT count(*) FROM event_activity_by_host v WHERE v.server = s.server)
            AS event_activity_by_host,
        (SELECT count(*) FROM statement_deltas v WHERE v.server = s.server) AS statement_deltas,
        (SELECT count(*) FROM statement_plans v WHERE v.server = s.server) AS statement_plans,
        (SELECT count(*) FROM statement_text_pieces v WHERE v.server = s.server)
            AS statement_text_pieces
    FROM servers s
)
SELECT view_name, server, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (server)) INTO NAME view_name VALUE row_count)
