-- Hours in which a statement took more than twice its median time per execution.
WITH d AS (SELECT DISTINCT * FROM sqlstat_deltas),
c AS (SELECT DISTINCT snap_id, instance_number, begin_interval_time FROM snap_calendar),
h AS (
  SELECT sql_id, date_trunc('hour', begin_interval_time) AS hour, sum(executions_delta) AS executions,
         sum(elapsed_time_delta) AS elapsed, sum(cpu_time_delta) AS cpu, sum(iowait_delta) AS iowait
  FROM d JOIN c USING (snap_id, instance_number) GROUP BY ALL
  HAVING sum(executions_delta) > 0 AND sum(elapsed_time_delta) IS NOT NULL
),
r AS (SELECT *, CAST(elapsed AS DOUBLE) / 1e6 / executions AS s_per_exec FROM h),
u AS (SELECT sql_id, median(s_per_exec) AS usual_s_per_exec FROM r GROUP BY sql_id)
SELECT sql_id, CAST(hour AS TIMESTAMP) AS hour, executions, s_per_exec, usual_s_per_exec,
       (s_per_exec - usual_s_per_exec) * executions AS lost_s,
       100.0 * CAST(cpu AS DOUBLE) / elapsed AS cpu_pct, 100.0 * CAST(iowait AS DOUBLE) / elapsed AS iowait_pct
FROM r JOIN u USING (sql_id) WHERE s_per_exec > 2 * usual_s_per_exec
