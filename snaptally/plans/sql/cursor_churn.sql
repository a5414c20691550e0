-- Statements whose cursors are reloaded, invalidated or parsed far more often than they need be.
-- uses: statement_deltas
WITH placed AS (
    SELECT server, dbid, instance_number, snap_id, sql_id, old_hash_value, address, startup_time,
           row_number() OVER (PARTITION BY server, dbid, instance_number, startup_time,
                                           sql_id, old_hash_value, address, text_subset
                              ORDER BY snap_id) = 1 AS is_first
    FROM (SELECT DISTINCT * FROM sql_counters WHERE executions > 0)
    JOIN (SELECT DISTINCT * FROM snapshots) USING (server, dbid, instance_number, snap_id)
), sums AS (
    SELECT server, sql_id,
           count(DISTINCT (dbid, instance_number, startup_time,
                           old_hash_value, address, text_subset)) AS cursors,
           sum(greatest(d.executions, 0))::BIGINT AS executions,
           sum(greatest(d.parse_calls, 0))::BIGINT AS parse_calls,
           sum(greatest(loads - is_first::INT, 0))::BIGINT AS reloads,
           sum(greatest(d.invalidations, 0))::BIGINT AS invalidations
    FROM statement_deltas d
    JOIN placed USING (server, dbid, instance_number, snap_id, sql_id, old_hash_value, address)
    GROUP BY ALL
)
SELECT *, parse_calls / nullif(executions, 0) AS parses_per_exec,
       reloads >= 2 * cursors AS reloaded, invalidations >= 2 * cursors AS invalidated,
       parse_calls >= 100 * cursors AND 2 * parse_calls::HUGEINT >= executions AS overparsed
FROM sums WHERE reloaded OR invalidated OR overparsed
