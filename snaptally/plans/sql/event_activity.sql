-- Active sessions per valid interval and event. Rates are integers in units of 1e-24 sessions,
-- and lose their last three digits, where the divisions err, once they have been added up.
-- uses: time_samples, timed_snapshots, snapshot_intervals
WITH deltas AS (
    SELECT server, dbid, instance_number, snap_id, kind, wait_class, event,
           CASE WHEN total_us < lag(total_us) OVER w THEN total_us
                ELSE total_us - lag(total_us) OVER w END AS delta_us,
           date_diff('second', lag(time) OVER w, time) AS span_s
    FROM time_samples JOIN timed_snapshots USING (server, dbid, instance_number, snap_id)
    WINDOW w AS (PARTITION BY server, dbid, instance_number, startup_time, kind, event
                 ORDER BY snap_id)
), rates AS (
    SELECT *, (delta_us * 1_000_000_000_000_000_000) // span_s AS rate FROM deltas WHERE span_s > 0
), netted AS (
    SELECT *,
           coalesce(sum(rate) FILTER (kind <> 'db' AND wait_class <> 'Idle')
                        OVER (PARTITION BY server, dbid, instance_number, snap_id), 0) AS explained,
           (CASE WHEN kind = 'db' THEN rate - explained ELSE rate END + 500) // 1000 AS net,
           10_000_000_000_000_000_000::HUGEINT AS hundredth
    FROM rates
)
SELECT server, dbid, instance_number, snap_id, time, elapsed_s, wait_class, event,
       CASE WHEN wait_class = 'Idle' THEN 'Inactive' ELSE 'Active' END AS status,
       ((2 * net + hundredth) // (2 * hundredth))::DOUBLE / 100 AS sessions
FROM netted JOIN snapshot_intervals USING (server, dbid, instance_number, snap_id)
WHERE valid AND net > hundredth
