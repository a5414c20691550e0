-- Each statement's row with the lowest snap_id in six months.
-- uses: statement_deltas
SELECT server, sql_id, old_hash_value, text_subset, snap_id
FROM statement_deltas
WHERE time BETWEEN TIMESTAMP '2023-10-08 12:00:00' AND TIMESTAMP '2024-04-08 12:00:00'
QUALIFY row_number() OVER (PARTITION BY server, sql_id
                           ORDER BY snap_id, old_hash_value, text_subset NULLS FIRST) = 1
