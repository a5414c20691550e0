-- Each statement's totals and ratios over six months.
-- uses: statement_deltas
WITH sums AS (
    SELECT server, sql_id,
           sum(elapsed_time) AS micros, sum(executions) AS runs, sum(elapsed_s) AS seconds_in_use,
           sum(rows_processed) AS row_total, sum(buffer_gets) AS gets, sum(disk_reads) AS reads,
           sum(fetches) AS fetch_total
    FROM statement_deltas
    WHERE executions > 0
      AND time BETWEEN TIMESTAMP '2023-10-08 12:00:00' AND TIMESTAMP '2024-04-08 12:00:00'
    GROUP BY ALL
)
SELECT server, sql_id, micros / 1000 AS elapsed_ms,
       runs::BIGINT AS executions,
       ((7200 * runs + seconds_in_use) // (2 * seconds_in_use))::BIGINT AS exec_per_hour,
       (sign(row_total) * ((2 * abs(row_total) + runs) // (2 * runs)))::BIGINT AS rows_per_exec,
       (sign(gets) * ((2 * abs(gets) + runs) // (2 * runs)))::BIGINT AS gets_per_exec,
       (sign(reads) * ((2 * abs(reads) + runs) // (2 * runs)))::BIGINT AS disk_per_exec,
       CASE WHEN fetch_total > 0
            THEN sign(row_total) * ((2 * abs(row_total) + fetch_total) // (2 * fetch_total))
       END::BIGINT AS rows_per_fetch,
       (rows_per_exec >= 1)::INT + (rows_per_exec >= 50)::INT + (rows_per_exec >= 100)::INT
           AS rows_band
FROM sums
