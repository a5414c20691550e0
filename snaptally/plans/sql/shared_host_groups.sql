-- Servers connected by chains of shared hosts.
WITH RECURSIVE placements AS (
    SELECT DISTINCT server, host_name FROM instances
), reached (server, other) AS (
    SELECT server, server FROM placements
    UNION
    SELECT r.server, b.server
    FROM reached r
    JOIN placements a ON a.server = r.other
    JOIN placements b ON b.host_name = a.host_name
)
SELECT r.server, min(other) AS group_name, count(DISTINCT other) AS servers,
       count(DISTINCT host_name) AS hosts
FROM reached r JOIN placements p ON p.server = r.other
GROUP BY r.server
