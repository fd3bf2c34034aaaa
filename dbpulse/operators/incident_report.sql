-- The busiest hour's statements against the hour before.
WITH s AS (
  SELECT DISTINCT instance_number, sample_id, session_id, session_serial_no, sample_time,
         CASE WHEN trim(sql_id, chr(32) || chr(9)) <> '' THEN sql_id END AS sql_id, sql_plan_hash_value,
         CASE WHEN trim(event, chr(32) || chr(9)) <> '' THEN event ELSE 'ON CPU' END AS event, blocking_session
  FROM session_samples
),
p AS (
  SELECT date_trunc('hour', sample_time) AS p0 FROM s GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
n AS (SELECT s.* FROM s, p WHERE sample_time BETWEEN p0 AND p0 + INTERVAL 1 HOUR),
b AS (SELECT s.* FROM s, p WHERE sample_time >= p0 - INTERVAL 1 HOUR AND sample_time < p0),
e AS (
  SELECT sql_id, event FROM n GROUP BY sql_id, event
  QUALIFY row_number() OVER (PARTITION BY sql_id ORDER BY count(*) DESC, event) = 1
),
a AS (SELECT sql_id, count(*) AS samples, count(blocking_session) AS blocked_samples FROM n GROUP BY sql_id)
SELECT a.sql_id, samples, (SELECT count(*) FROM b WHERE b.sql_id IS NOT DISTINCT FROM a.sql_id) AS baseline_samples,
       100.0 * samples / (SELECT count(*) FROM n) AS pct, e.event, blocked_samples,
       EXISTS (SELECT 1 FROM b WHERE b.sql_id IS NOT DISTINCT FROM a.sql_id) AND EXISTS (
         SELECT 1 FROM n WHERE n.sql_id IS NOT DISTINCT FROM a.sql_id AND n.sql_plan_hash_value <> 0
         AND NOT EXISTS (SELECT 1 FROM b WHERE b.sql_id IS NOT DISTINCT FROM a.sql_id
                         AND b.sql_plan_hash_value = n.sql_plan_hash_value)) AS new_plan,
       t.sql_text
FROM a JOIN e ON e.sql_id IS NOT DISTINCT FROM a.sql_id LEFT JOIN sql_texts t ON t.sql_id = a.sql_id
