-- Complete texts that are equal but for literals, case and spacing.
-- uses: statement_text
WITH patterns AS (
    SELECT server, sql_id,
           regexp_replace(sql_text, $$'(?:[^']|'')*'?$$, '?', 'g') AS without_strings,
           regexp_replace(without_strings, '(^|[^A-Za-z0-9_.])[0-9][A-Za-z0-9_.]*', '\1?', 'g')
               AS without_numbers,
           translate(without_numbers, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered,
           trim(regexp_replace(lowered, '[ \t\r\n]+', ' ', 'g'), ' ') AS pattern
    FROM statement_text WHERE complete
)
SELECT server, pattern, count(*) AS statements, min(sql_id) AS example_sql_id
FROM patterns GROUP BY ALL HAVING count(*) >= 2
