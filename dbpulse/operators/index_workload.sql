-- Samples per statement and plan whose archived plan uses index 'ORD_HDR~0' and whose text matches.
WITH pairs AS (
  SELECT DISTINCT sql_id, plan_hash_value FROM plan_lines
  WHERE plan_source = 'history' AND object_name = 'ORD_HDR~0'
    AND sql_id IN (SELECT sql_id FROM sql_texts WHERE upper(sql_text) LIKE '%ORD_HDR%')
),
s AS (SELECT DISTINCT * FROM session_samples),
c AS (
  SELECT s.sql_id, s.sql_plan_hash_value, count(*) AS samples
  FROM s JOIN pairs p ON p.sql_id = s.sql_id AND p.plan_hash_value = s.sql_plan_hash_value
  GROUP BY s.sql_id, s.sql_plan_hash_value
)
SELECT c.sql_id, c.sql_plan_hash_value, c.samples,
       substr(trim(t.sql_text, chr(32) || chr(9)), 1, 4000) AS sql_text
FROM c LEFT JOIN sql_texts t ON t.sql_id = c.sql_id
