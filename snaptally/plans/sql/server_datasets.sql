-- Whether each registered server supplied each raw table.
-- uses: distinct_row_counts
SELECT server, dataset, row_count > 0 AS supplied FROM distinct_row_counts
