-- Per statement, plan, execution start, module and client: time, executions and I/O.
WITH s AS (
  SELECT DISTINCT * FROM session_samples WHERE sql_id IS NOT NULL
)
SELECT sql_id, sql_plan_hash_value, sql_exec_start, module, client_id,
       CAST(epoch(date_trunc('second', max(sample_time))) - epoch(date_trunc('second', sql_exec_start)) AS BIGINT) AS secs,
       count(DISTINCT sql_exec_id) AS exec_ids,
       count(*) AS samples,
       CAST(sum(delta_read_io_bytes) AS DOUBLE) / 1073741824 AS gib,
       CAST(sum(delta_read_io_requests) AS DOUBLE) / 1000 AS k_requests
FROM s
GROUP BY sql_id, sql_plan_hash_value, sql_exec_start, module, client_id
