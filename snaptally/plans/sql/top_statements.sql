-- Each server's 100 costliest statements of the last 24 hours.
-- uses: statement_deltas
WITH sums AS (
    SELECT server, sql_id, old_hash_value, command_name, text_subset,
           sum(elapsed_time) AS micros, sum(executions) AS runs, sum(elapsed_s) AS seconds_in_use,
           sum(rows_processed) AS row_total, sum(buffer_gets) AS gets, sum(disk_reads) AS reads,
           sum(fetches) AS fetch_total
    FROM statement_deltas
    WHERE executions > 0
      AND time BETWEEN TIMESTAMP '2024-04-07 12:00:00' AND TIMESTAMP '2024-04-08 12:00:00'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY server
                                 ORDER BY micros DESC NULLS LAST, sql_id, old_hash_value,
                                          command_name, text_subset NULLS FIRST) AS place
    FROM sums QUALIFY place <= 100
)
SELECT server, place::INT AS rank, sql_id, old_hash_value, command_name,
       coalesce(text_subset, command_name) AS label, micros / 60000000 AS elapsed_min,
       runs::BIGINT AS executions,
       ((7200 * runs + seconds_in_use) // (2 * seconds_in_use))::BIGINT AS exec_per_hour,
       (sign(row_total) * ((2 * abs(row_total) + runs) // (2 * runs)))::BIGINT AS rows_per_exec,
       (sign(gets) * ((2 * abs(gets) + runs) // (2 * runs)))::BIGINT AS gets_per_exec,
       (sign(reads) * ((2 * abs(reads) + runs) // (2 * runs)))::BIGINT AS disk_per_exec,
       CASE WHEN fetch_total > 0
            THEN sign(row_total) * ((2 * abs(row_total) + fetch_total) // (2 * fetch_total))
       END::BIGINT AS rows_per_fetch,
       (exec_per_hour >= 60)::INT + (exec_per_hour >= 3600)::INT
           + (exec_per_hour >= 36000)::INT + (exec_per_hour >= 360000)::INT AS rate_band,
       (row_number() OVER (PARTITION BY server ORDER BY runs DESC, place))::INT AS display_order
FROM ranked
