-- Text pieces whose last snapshot exists, in display order.
WITH dated AS (
    SELECT p.server, sql_id, piece, sql_text, max(snap_time) AS last_snap_time
    FROM text_pieces p JOIN snapshots s ON s.server = p.server AND s.snap_id = p.last_snap_id
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY server, sql_id ORDER BY last_snap_time, piece))::INT
              AS position
FROM dated
