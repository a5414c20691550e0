-- The log of a load into an empty store.
-- uses: distinct_row_counts
SELECT server, dataset, CASE WHEN s.error_message <> '' THEN 0 ELSE row_count END AS stored_rows,
       coalesce(s.error_message, '') AS error_message
FROM distinct_row_counts JOIN servers s USING (server)
