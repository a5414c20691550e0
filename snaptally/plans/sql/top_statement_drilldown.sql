-- The top statements with their text and latest plan.
-- uses: top_statements, statement_text, statement_plans
WITH latest_plans AS (
    SELECT *, count(*) OVER (PARTITION BY server, sql_id) AS plan_count
    FROM statement_plans
    QUALIFY row_number() OVER (PARTITION BY server, sql_id
                               ORDER BY last_active_time DESC NULLS LAST, plan_hash_value DESC) = 1
)
SELECT server, rank, sql_id, elapsed_min, executions, sql_text, coalesce(plan_count, 0) AS plans,
       plan_hash_value, plan
FROM top_statements
LEFT JOIN statement_text USING (server, sql_id)
LEFT JOIN latest_plans USING (server, sql_id)
