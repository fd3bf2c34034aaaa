-- Activity since the start of the hour of the latest sample, per statement and plan.
WITH s AS (
  SELECT DISTINCT * FROM session_samples
  WHERE sample_time > (SELECT date_trunc('hour', max(sample_time)) FROM session_samples)
),
g AS (
  SELECT sql_id, sql_plan_hash_value, max(client_id) AS client_id, max(program) AS program,
         max(module) AS module, min(sql_exec_start) AS first_exec_start,
         max(sample_time) AS last_sample_time, CAST(count(*) AS DOUBLE) / 5 AS load
  FROM s GROUP BY sql_id, sql_plan_hash_value
)
SELECT g.*, t.sql_text FROM g LEFT JOIN sql_texts t ON t.sql_id = g.sql_id
