-- The 100 costliest statements of the fleet.
-- uses: statement_totals
SELECT (row_number() OVER (ORDER BY sum(micros) DESC, sql_id))::INT AS rank, sql_id,
       count(*) AS servers, sum(runs)::BIGINT AS executions, sum(micros) / 60000000 AS elapsed_min,
       sum(micros) / sum(sum(micros)) OVER () AS share,
       first(server ORDER BY micros DESC, server) AS top_server
FROM statement_totals GROUP BY sql_id
QUALIFY rank <= 100
