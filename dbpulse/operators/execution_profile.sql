-- Per execution, plan line and event: samples, bytes read and share of the execution's samples.
WITH s AS (
  SELECT DISTINCT * FROM session_samples WHERE sql_id IS NOT NULL AND sql_exec_start IS NOT NULL
),
g AS (
  SELECT sql_id, sql_exec_start, sql_exec_id, sql_plan_hash_value, sql_plan_line_id,
         coalesce(event, 'ON CPU') AS event, count(*) AS samples,
         CAST(sum(delta_read_io_bytes) AS BIGINT) AS read_bytes
  FROM s GROUP BY sql_id, sql_exec_start, sql_exec_id, sql_plan_hash_value, sql_plan_line_id, coalesce(event, 'ON CPU')
)
SELECT *, CAST(samples AS DOUBLE) * 100.0
          / CAST(sum(samples) OVER (PARTITION BY sql_id, sql_exec_start, sql_exec_id) AS DOUBLE) AS pct
FROM g
