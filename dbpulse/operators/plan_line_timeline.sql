-- Per statement, plan and line: mean seconds to the line's first sample and longest mean full time.
WITH s AS (
  SELECT DISTINCT * FROM session_samples
  WHERE sql_id IS NOT NULL AND CAST(sample_time AS DATE) = CAST(sql_exec_start AS DATE)
),
g AS (
  SELECT sql_id, sql_plan_hash_value, coalesce(sql_plan_line_id, 0) AS line, sql_exec_start,
         sql_exec_id, min(sample_time) AS ft, max(sample_time) AS lt
  FROM s GROUP BY sql_id, sql_plan_hash_value, coalesce(sql_plan_line_id, 0), sql_exec_start, sql_exec_id
),
e AS (
  SELECT *, max(lt) OVER (PARTITION BY sql_id, sql_plan_hash_value, sql_exec_start, sql_exec_id) AS el
  FROM g
),
p AS (
  SELECT sql_id, sql_plan_hash_value, line,
         avg(epoch(date_trunc('second', ft)) - epoch(date_trunc('second', sql_exec_start))) AS mean_start_s,
         avg(epoch(date_trunc('second', el)) - epoch(date_trunc('second', sql_exec_start))) AS mf
  FROM e GROUP BY sql_id, sql_plan_hash_value, line
)
SELECT sql_id, sql_plan_hash_value, CAST(line AS BIGINT) AS line, mean_start_s,
       max(mf) OVER (PARTITION BY sql_id, sql_plan_hash_value) AS max_mean_full_s
FROM p
