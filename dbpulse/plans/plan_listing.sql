-- One indented plan text per source, statement, plan and child cursor.
SELECT plan_source, sql_id, plan_hash_value, child_number, count(*) AS lines,
       string_agg(CAST(id AS VARCHAR) || ' ' || repeat(' ', CAST(2 * coalesce(depth, 0) AS INTEGER)) || operation
                  || coalesce(' ' || options, '') || coalesce(' ' || object_name, ''), chr(10) ORDER BY id) AS plan_text
FROM plan_lines
GROUP BY plan_source, sql_id, plan_hash_value, child_number
