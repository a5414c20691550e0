-- One line per registered server.
-- uses: server_status, uptime, timed_snapshots, peak_activity, top_statements
SELECT server, version, error_message, uptime_days, last_snapshot_time,
       wait_class AS top_wait_class, peak_sessions,
       sql_id AS top_sql_id, elapsed_min AS top_elapsed_min
FROM server_status
LEFT JOIN (SELECT server, uptime_days FROM uptime WHERE is_current) USING (server)
LEFT JOIN (SELECT server, max(time) AS last_snapshot_time FROM timed_snapshots GROUP BY ALL)
    USING (server)
LEFT JOIN (SELECT DISTINCT ON (server) * FROM peak_activity ORDER BY peak_sessions DESC, wait_class)
    USING (server)
LEFT JOIN (SELECT * FROM top_statements WHERE rank = 1) USING (server)
