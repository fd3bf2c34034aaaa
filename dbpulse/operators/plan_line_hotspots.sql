-- Sampled time per statement, plan and plan line, with the line's operation and share of the statement.
WITH s AS (SELECT DISTINCT * FROM session_samples WHERE sql_id IS NOT NULL),
lines AS (
  SELECT sql_id, sql_plan_hash_value, sql_plan_line_id, count(*) AS samples FROM s GROUP BY ALL
),
shares AS (SELECT *, sum(samples) OVER (PARTITION BY sql_id) AS statement_samples FROM lines),
names AS (
  SELECT sql_id, plan_hash_value, id, max(operation) AS operation, max(options) AS options,
         max(object_name) AS object_name
  FROM plan_lines WHERE plan_source = 'history' GROUP BY ALL
)
SELECT l.sql_id, l.sql_plan_hash_value, l.sql_plan_line_id, n.operation, n.options, n.object_name, l.samples,
       CAST(l.samples AS DOUBLE) * 10.0 AS db_seconds,
       CAST((l.samples * 20000 + l.statement_samples) // (2 * l.statement_samples) AS DOUBLE) / 100.0
         AS pct_of_statement
FROM shares l
LEFT JOIN names n ON n.sql_id = l.sql_id AND n.plan_hash_value = l.sql_plan_hash_value
                 AND n.id = l.sql_plan_line_id
