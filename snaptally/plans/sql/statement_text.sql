-- The whole text of each statement.
-- uses: statement_text_pieces
SELECT server, sql_id, coalesce(string_agg(p.sql_text, '' ORDER BY piece), '') AS sql_text,
       count(*) AS pieces,
       list(piece ORDER BY piece) = range(count(*)) AND count(p.sql_text) = count(*) AS complete
FROM statement_text_pieces p GROUP BY server, sql_id
