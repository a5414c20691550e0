-- Active sessions without corrections for restarts, gaps and the clock.
-- uses: time_samples, snapshot_intervals
WITH deltas AS (
    SELECT *, total_us - lag(total_us) OVER (PARTITION BY server, dbid, instance_number, kind, event
                                             ORDER BY snap_id) AS delta_us
    FROM time_samples
), kept AS (
    SELECT *,
           CASE WHEN kind <> 'db' THEN delta_us
                ELSE coalesce(sum(delta_us) FILTER (kind = 'wait' AND wait_class <> 'Idle')
                                  OVER (PARTITION BY server, dbid, instance_number, snap_id), 0)
           END AS charted_us
    FROM deltas JOIN snapshot_intervals USING (server, dbid, instance_number, snap_id)
    WHERE local_elapsed_s > 0 AND delta_us > 10000 * local_elapsed_s
)
SELECT server, dbid, instance_number, snap_id, time, local_elapsed_s AS elapsed_s,
       wait_class, event, CASE WHEN wait_class = 'Idle' THEN 'Inactive' ELSE 'Active' END AS status,
       ((charted_us + 5000 * local_elapsed_s) // (10000 * local_elapsed_s))::DOUBLE / 100
           AS sessions
FROM kept
