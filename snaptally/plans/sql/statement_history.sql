-- Every delta of six months, numbered from the newest time.
-- uses: statement_deltas
SELECT server, dbid, instance_number, snap_id, sql_id, old_hash_value, address, time,
       (dense_rank() OVER (PARTITION BY server, sql_id ORDER BY time DESC))::INT AS recency,
       executions, rows_processed, buffer_gets, disk_reads, fetches
FROM statement_deltas
WHERE time BETWEEN TIMESTAMP '2023-10-08 12:00:00' AND TIMESTAMP '2024-04-08 12:00:00'
