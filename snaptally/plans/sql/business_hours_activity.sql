-- Activity in and out of 08:00 to 18:00 on each server's clock.
-- uses: activity_by_wait_class
SELECT server, wait_class,
       hour(timezone(coalesce(time_zone, 'UTC'), timezone('UTC', time))) BETWEEN 8 AND 17
           AS business_hours,
       count(*) AS points, avg(sessions) AS mean_sessions, max(sessions) AS peak_sessions
FROM activity_by_wait_class LEFT JOIN servers USING (server)
GROUP BY ALL
