-- Statements on three servers or more, against their median time per execution.
-- uses: statement_totals
WITH middles AS (
    SELECT sql_id, count(*) AS servers, median(micros / 1000 / runs) AS median_ms,
           list(t ORDER BY micros / runs)[(count(*) + 1) // 2] AS low,
           list(t ORDER BY micros / runs)[(count(*) + 2) // 2] AS high
    FROM statement_totals t GROUP BY sql_id HAVING count(*) >= 3
)
SELECT sql_id, server, runs::BIGINT AS executions, micros / 1000 / runs AS ms_per_exec, median_ms,
       servers,
       micros * low.runs * high.runs > runs * (low.micros * high.runs + high.micros * low.runs)
           AS outlier
FROM statement_totals JOIN middles USING (sql_id)
