-- Statements ranked by sampled activity, rolled up from execution groups.
WITH s AS (
  SELECT DISTINCT * FROM session_samples WHERE sql_id IS NOT NULL
),
g AS (
  SELECT sql_id, sql_plan_hash_value, module, sql_exec_start,
         count(DISTINCT sql_exec_id) AS execs,
         sum(delta_read_io_bytes) AS rb,
         CAST(epoch(date_trunc('second', max(sample_time))) - epoch(date_trunc('second', sql_exec_start)) AS BIGINT) AS secs,
         count(*) AS smpl
  FROM s GROUP BY sql_id, sql_plan_hash_value, module, sql_exec_start
),
m AS (
  SELECT sql_id, module,
         row_number() OVER (PARTITION BY sql_id ORDER BY execs DESC, module DESC NULLS LAST) AS rn
  FROM g
),
a AS (
  SELECT sql_id, min(sql_exec_start) AS first_start, max(sql_exec_start) AS last_start,
         max(sql_plan_hash_value) AS max_plan, CAST(sum(execs) AS BIGINT) AS executions,
         CAST(sum(rb) AS DOUBLE) / 1073741824 AS gib,
         CAST(sign(sum(secs)) * ((200 * abs(CAST(sum(secs) AS HUGEINT)) + count(secs)) // (2 * nullif(count(secs), 0))) AS DOUBLE) / 100 AS mean_secs,
         CAST(sum(secs) AS BIGINT) AS total_secs,
         CAST(sum(smpl) AS BIGINT) AS samples
  FROM g GROUP BY sql_id
)
SELECT a.sql_id, m.module, a.first_start, a.last_start, a.max_plan, a.executions, a.gib,
       a.mean_secs, a.total_secs, a.samples,
       trim(substr(t.sql_text, 1, 400), chr(32) || chr(9)) AS sql_text
FROM a
JOIN m ON m.sql_id = a.sql_id AND m.rn = 1
LEFT JOIN sql_texts t ON t.sql_id = a.sql_id
