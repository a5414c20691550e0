-- The plans of each statement, line by line.
-- uses: statement_plans
SELECT server, sql_id, plan_hash_value,
       generate_subscripts(string_split(plan, chr(10)), 1)::INT AS line_no,
       unnest(string_split(plan, chr(10))) AS plan_table_output, last_active_time
FROM statement_plans
