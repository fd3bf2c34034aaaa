-- Statements whose newest plan is at least twice as slow per execution as the one it replaced.
WITH cal AS (SELECT DISTINCT snap_id, instance_number, begin_interval_time FROM snap_calendar),
st AS (
  SELECT DISTINCT snap_id, instance_number, sql_id, plan_hash_value, elapsed_time_delta, executions_delta
  FROM sqlstat_deltas
),
p AS (
  SELECT sql_id, plan_hash_value, min(begin_interval_time) AS fb,
         CAST(sum(elapsed_time_delta) AS DOUBLE) / 1e6 / CAST(coalesce(nullif(sum(executions_delta), 0), 1) AS DOUBLE) AS spe
  FROM st JOIN cal USING (snap_id, instance_number)
  GROUP BY sql_id, plan_hash_value
),
q AS (
  SELECT *, row_number() OVER w AS rn, lead(plan_hash_value) OVER w AS pp, lead(spe) OVER w AS ps
  FROM p WINDOW w AS (PARTITION BY sql_id ORDER BY fb DESC, plan_hash_value DESC)
)
SELECT sql_id, pp AS previous_plan, plan_hash_value AS latest_plan, ps AS previous_s_per_exec,
       spe AS latest_s_per_exec, CASE WHEN ps = 0 THEN NULL ELSE spe / ps END AS ratio
FROM q
WHERE rn = 1 AND pp IS NOT NULL AND spe IS NOT NULL AND ps IS NOT NULL AND spe > 0 AND spe >= 2 * ps
