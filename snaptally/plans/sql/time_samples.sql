-- The running microseconds of listed wait events, of CPU time and of database time.
SELECT DISTINCT server, dbid, instance_number, snap_id, 'wait' AS kind, wait_class, event,
       time_waited_micro::HUGEINT AS total_us
FROM wait_counters JOIN event_names USING (server, event_id)
UNION
SELECT server, dbid, instance_number, snap_id, 'cpu', 'CPU', 'CPU', value::HUGEINT * 10000
FROM stat_counters WHERE name = 'CPU used by this session'
UNION
SELECT server, dbid, instance_number, snap_id, 'db', 'CPU', 'Other DB time', value::HUGEINT * 10000
FROM stat_counters WHERE name = 'DB time'
