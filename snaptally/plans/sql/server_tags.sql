-- The versions and platforms in use.
-- uses: server_status
SELECT 'version' AS kind, version AS tag FROM server_status WHERE version IS NOT NULL
UNION
SELECT 'platform', platform FROM server_status WHERE platform IS NOT NULL
