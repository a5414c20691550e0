-- Daily CPU activity per version and platform.
-- uses: activity_by_wait_class, servers_by_tag
SELECT tag, time::DATE AS day, count(DISTINCT server) AS servers,
       avg(sessions) AS mean_sessions, max(sessions) AS peak_sessions
FROM activity_by_wait_class JOIN servers_by_tag USING (server)
WHERE starts_with(wait_class, 'CPU')
GROUP BY ALL
