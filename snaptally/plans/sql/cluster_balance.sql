-- Each instance's share of its database's daily time.
-- uses: daily_db_time
SELECT server, dbid, instance_number, day, count(*) OVER w AS instances, db_time_s,
       db_time_s / nullif(sum(db_time_s) OVER w, 0) AS share
FROM daily_db_time
WINDOW w AS (PARTITION BY server, dbid, day)
QUALIFY count(*) OVER w >= 2
