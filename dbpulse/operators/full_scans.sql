-- Tables read in full by sampled plan lines, with the statement sampled most on each.
WITH s AS (
  SELECT DISTINCT instance_number, sample_id, session_id, session_serial_no, sql_id, sql_plan_hash_value,
         sql_plan_line_id, delta_read_io_bytes
  FROM session_samples
),
l AS (
  SELECT DISTINCT sql_id, plan_hash_value, id, object_no FROM plan_lines
  WHERE plan_source = 'history' AND operation = 'TABLE ACCESS' AND options IN ('FULL', 'STORAGE FULL')
    AND object_no IS NOT NULL
),
hits AS (
  SELECT l.object_no, s.sql_id, s.delta_read_io_bytes AS b
  FROM s JOIN l ON s.sql_id = l.sql_id AND s.sql_plan_hash_value = l.plan_hash_value AND s.sql_plan_line_id = l.id
),
top AS (
  SELECT object_no, sql_id FROM hits GROUP BY object_no, sql_id
  QUALIFY row_number() OVER (PARTITION BY object_no ORDER BY count(*) DESC, sql_id) = 1
),
t AS (
  SELECT object_no, count(*) AS samples, sum(b) AS read_bytes, count(DISTINCT sql_id) AS statements
  FROM hits GROUP BY object_no
)
SELECT t.object_no, o.owner, o.object_name, o.num_rows, t.samples, t.read_bytes, t.statements, top.sql_id AS top_sql_id
FROM t JOIN top USING (object_no) LEFT JOIN db_objects o ON o.object_id = t.object_no
