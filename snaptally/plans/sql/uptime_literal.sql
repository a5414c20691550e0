-- Whole days between the local startup dates of each connected instance.
-- uses: instance_history
SELECT server, startup_time, startup_time::DATE AS startup_date,
       (coalesce(lead(startup_time::DATE) OVER (PARTITION BY server ORDER BY startup_time),
                 DATE '2024-04-09') - startup_time::DATE)::DOUBLE AS uptime_days
FROM instance_history
