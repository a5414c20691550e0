-- Active sessions per server, time and class over 30 days.
-- uses: event_activity
SELECT server, time, wait_class, sum(round(a.sessions * 100)) / 100 AS sessions,
       max(a.sessions) AS top_event_sessions
FROM event_activity a
WHERE wait_class <> 'Idle'
  AND time BETWEEN TIMESTAMP '2024-03-09 12:00:00' AND TIMESTAMP '2024-04-08 12:00:00'
GROUP BY ALL
