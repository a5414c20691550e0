-- Each stored plan as an indented listing.
SELECT server, plan_hash_value, count(*) AS steps,
       string_agg(concat(repeat('  ', depth), operation, ' ' || object_name,
                         ' (cost=' || cost || ')'),
                  chr(10) ORDER BY step_id) AS plan
FROM (SELECT DISTINCT * FROM plan_steps) GROUP BY ALL
