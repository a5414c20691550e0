-- One statement on every registered server.
-- uses: statement_profile, statement_history, statement_text
SELECT server, elapsed_ms, executions, exec_per_hour, gets_per_exec,
       coalesce(h.row_count, 0) AS history_rows, sql_text, coalesce(u.plan_count, 0) AS plans,
       last_use AS last_active_time
FROM (SELECT server, '2609ttnwbrhq7' AS sql_id FROM servers)
LEFT JOIN statement_profile USING (server, sql_id)
LEFT JOIN statement_text USING (server, sql_id)
LEFT JOIN (SELECT server, sql_id, count(*) AS row_count FROM statement_history GROUP BY ALL) h
    USING (server, sql_id)
LEFT JOIN (SELECT server, sql_id, count(DISTINCT plan_hash_value) AS plan_count,
                  max(last_active_time) AS last_use
           FROM plan_usage GROUP BY ALL) u USING (server, sql_id)
