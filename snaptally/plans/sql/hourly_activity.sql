-- Activity spread over the UTC hours that each interval overlaps.
-- uses: event_activity
WITH spread AS (
    SELECT *, time - to_seconds(elapsed_s) AS start_time,
           unnest(range(date_trunc('hour', time - to_seconds(elapsed_s)), time, INTERVAL 1 HOUR))
               AS hour
    FROM event_activity WHERE status = 'Active'
)
SELECT server, hour, wait_class,
       sum(s.sessions * date_diff('second', greatest(start_time, hour),
                                  least(time, hour + INTERVAL 1 HOUR))) / 3600 AS sessions
FROM spread s GROUP BY ALL
