-- Distinct value combinations and density of chosen sample columns and composite keys.
WITH c AS (
  SELECT 'sql_id' AS column_group, count(DISTINCT sql_id) AS n FROM session_samples
  UNION ALL
  SELECT 'session_id', count(DISTINCT session_id) FROM session_samples
  UNION ALL
  SELECT 'module', count(DISTINCT module) FROM session_samples
  UNION ALL
  SELECT 'sql_id,sql_plan_hash_value', count(DISTINCT (sql_id, sql_plan_hash_value))
  FROM session_samples WHERE sql_id IS NOT NULL AND sql_plan_hash_value IS NOT NULL
  UNION ALL
  SELECT 'instance_number,session_id,session_serial_no',
         count(DISTINCT (instance_number, session_id, session_serial_no))
  FROM session_samples
  WHERE instance_number IS NOT NULL AND session_id IS NOT NULL AND session_serial_no IS NOT NULL
)
SELECT column_group, CAST(n AS BIGINT) AS distinct_count,
       CASE WHEN n > 0 THEN 1.0 / CAST(n AS DOUBLE) END AS density
FROM c
