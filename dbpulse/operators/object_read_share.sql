-- Bytes read per statement on archived plan lines touching object 20001, with percent of total.
WITH l AS (
  SELECT DISTINCT sql_id, plan_hash_value, id FROM plan_lines
  WHERE plan_source = 'history' AND object_no = 20001
),
s AS (SELECT DISTINCT * FROM session_samples WHERE sql_id IS NOT NULL),
j AS (
  SELECT s.sql_id, CAST(sum(s.delta_read_io_bytes) AS BIGINT) AS read_bytes
  FROM s JOIN l ON l.sql_id = s.sql_id AND l.plan_hash_value = s.sql_plan_hash_value
               AND l.id = s.sql_plan_line_id
  GROUP BY s.sql_id
),
tot AS (SELECT CAST(sum(read_bytes) AS HUGEINT) AS t FROM j)
SELECT j.sql_id, j.read_bytes,
       CASE WHEN tot.t > 0 THEN
         CAST(sign(j.read_bytes) * ((20000 * abs(CAST(j.read_bytes AS HUGEINT)) + tot.t) // (2 * tot.t)) AS DOUBLE) / 100
       END AS pct,
       trim(substr(x.sql_text, 1, 2000), chr(32) || chr(9)) AS sql_text
FROM j CROSS JOIN tot LEFT JOIN sql_texts x ON x.sql_id = j.sql_id
