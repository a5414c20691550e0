-- The highest activity per server and class, and when it first came.
-- uses: activity_by_wait_class
SELECT server, wait_class, max(sessions) AS peak_sessions,
       first(time ORDER BY sessions DESC, time) AS peak_time
FROM activity_by_wait_class GROUP BY ALL
