-- The five heaviest non-idle events per server and day.
-- uses: wait_deltas
WITH daily AS (
    SELECT server, time::DATE AS day, event, sum(waits)::BIGINT AS wait_count,
           sum(waited_us) AS total_us
    FROM wait_deltas WHERE wait_class <> 'Idle' AND waited_us > 0 AND waits IS NOT NULL
    GROUP BY ALL
)
SELECT server, day,
       (row_number() OVER (PARTITION BY server, day ORDER BY total_us DESC, event))::INT AS rank,
       event, wait_count AS waits, total_us / 1000000 AS waited_s,
       total_us / nullif(wait_count, 0) / 1000 AS avg_wait_ms,
       total_us / sum(total_us) OVER (PARTITION BY server, day) AS share
FROM daily QUALIFY rank <= 5
