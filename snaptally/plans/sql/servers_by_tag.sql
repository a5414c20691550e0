-- The servers on each version and platform.
-- uses: server_status
SELECT version AS tag, server FROM server_status WHERE version IS NOT NULL
UNION
SELECT platform, server FROM server_status WHERE platform IS NOT NULL
