-- The label and value of each row of the four dashboard reports, under every tag of its server.
-- uses: servers_by_tag, activity_by_wait_class, execution_rate, top_statements, statement_profile
SELECT tag, server, report, time, rank, label, value
FROM (
    SELECT server, 'activity_by_wait_class' AS report, time, NULL::INT AS rank,
           wait_class AS label, sessions AS value
    FROM activity_by_wait_class
    UNION ALL
    SELECT server, 'execution_rate', time, NULL, command_name, exec_per_s FROM execution_rate
    UNION ALL
    SELECT server, 'top_statements', NULL, rank, sql_id, elapsed_min FROM top_statements
    UNION ALL
    SELECT server, 'statement_profile', NULL, NULL, sql_id, elapsed_ms FROM statement_profile
) JOIN servers_by_tag USING (server)
