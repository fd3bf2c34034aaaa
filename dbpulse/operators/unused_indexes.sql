-- Candidate unused indexes of APPOWN with table size, recent changes and last analysis.
WITH cand AS (
  SELECT object_name FROM db_objects WHERE owner = 'APPOWN' AND object_type = 'INDEX'
  EXCEPT
  SELECT p.object_name FROM session_samples h
  JOIN plan_lines p ON p.sql_id = h.sql_id AND p.plan_hash_value = h.sql_plan_hash_value
                   AND p.id = h.sql_plan_line_id
  WHERE h.sample_time >= TIMESTAMP '2026-03-02 00:00:00' AND p.plan_source = 'history'
    AND p.object_type = 'INDEX'
  EXCEPT
  SELECT object_name FROM plan_lines WHERE plan_source = 'cursor'
),
m AS (
  SELECT table_name, changes FROM (
    SELECT table_name,
           coalesce(inserts, 0) + coalesce(updates, 0) + coalesce(deletes, 0) AS changes,
           row_number() OVER (PARTITION BY table_name ORDER BY capture_time DESC,
             coalesce(inserts, 0) + coalesce(updates, 0) + coalesce(deletes, 0) DESC) AS rn
    FROM mod_captures WHERE table_owner = 'APPOWN'
  ) WHERE rn = 1
),
t AS (
  SELECT object_name AS table_name, max(last_analyzed) AS last_analyzed
  FROM db_objects WHERE owner = 'APPOWN' AND object_type = 'TABLE' GROUP BY object_name
)
SELECT i.object_name AS index_name, i.table_name,
       CAST(sign(i.num_rows) * ((2 * abs(CAST(i.num_rows AS HUGEINT)) * 100 + 1000000) // 2000000) AS DOUBLE) / 100 AS rows_m,
       CAST(sign(coalesce(m.changes, 0)) * ((2 * abs(CAST(coalesce(m.changes, 0) AS HUGEINT)) * 100 + 1000000) // 2000000) AS DOUBLE) / 100 AS dml_m,
       t.last_analyzed
FROM db_objects i
JOIN cand c ON c.object_name = i.object_name
LEFT JOIN m ON m.table_name = i.table_name
LEFT JOIN t ON t.table_name = i.table_name
WHERE i.owner = 'APPOWN' AND i.object_type = 'INDEX'
