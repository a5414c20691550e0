-- Class sums more than six median deviations above their median, in hundredths of a session.
-- uses: event_activity
WITH sums AS (
    SELECT server, dbid, instance_number, snap_id, wait_class, time,
           sum(round(sessions * 100)) AS amount
    FROM event_activity WHERE status = 'Active' GROUP BY ALL
), usual AS (
    SELECT server, dbid, instance_number, wait_class,
           median(amount) AS middle, mad(amount) AS spread
    FROM sums GROUP BY ALL
)
SELECT server, dbid, instance_number, snap_id, wait_class, time, amount / 100 AS sessions,
       middle / 100 AS median_sessions, spread / 100 AS deviation
FROM sums JOIN usual USING (server, dbid, instance_number, wait_class)
WHERE spread > 0 AND amount - middle > 6 * spread
