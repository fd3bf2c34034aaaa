-- Workload of statements whose upper-cased text matches '%ORD_HDR%'.
WITH ids AS (
  SELECT DISTINCT sql_id FROM sql_texts WHERE upper(sql_text) LIKE '%ORD_HDR%'
),
s AS (
  SELECT DISTINCT * FROM session_samples WHERE sql_id IN (SELECT sql_id FROM ids)
),
g AS (
  SELECT snap_id, module, sql_id, sql_plan_hash_value, sql_exec_start,
         sum(delta_read_io_bytes) AS rb,
         CAST(epoch(date_trunc('second', max(sample_time))) - epoch(date_trunc('second', sql_exec_start)) AS BIGINT) AS secs
  FROM s GROUP BY snap_id, module, sql_id, sql_plan_hash_value, sql_exec_start
),
a AS (
  SELECT sql_id, sql_plan_hash_value, avg(secs) AS mean_secs, CAST(sum(secs) AS BIGINT) AS total_secs,
         max(sql_exec_start) AS last_start, count(*) AS groups,
         count(DISTINCT coalesce(CAST(sql_exec_start AS VARCHAR), 'none')) AS executions,
         CAST(sum(rb) AS DOUBLE) / 1073741824 AS gib
  FROM g GROUP BY sql_id, sql_plan_hash_value
)
SELECT a.*, substr(trim(t.sql_text, chr(32) || chr(9)), 1, 4000) AS sql_text
FROM a LEFT JOIN sql_texts t ON t.sql_id = a.sql_id
