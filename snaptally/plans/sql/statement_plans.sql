-- The plans of each statement.
-- uses: plan_text
SELECT server, sql_id, plan_hash_value, max(u.last_active_time) AS last_active_time, plan
FROM plan_usage u LEFT JOIN plan_text USING (server, plan_hash_value)
GROUP BY ALL
