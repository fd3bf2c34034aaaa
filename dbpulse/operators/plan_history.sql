-- Per statement and plan: snapshot range, executions and mean rounded per-execution figures.
WITH cal AS (
  SELECT DISTINCT snap_id, instance_number, begin_interval_time FROM snap_calendar
),
st AS (
  SELECT DISTINCT snap_id, instance_number, sql_id, plan_hash_value, executions_delta,
         disk_reads_delta, buffer_gets_delta, physical_read_bytes_delta, rows_processed_delta,
         end_of_fetch_count_total, elapsed_time_delta
  FROM sqlstat_deltas
),
r AS (
  SELECT st.*, cal.begin_interval_time,
         CAST(coalesce(nullif(executions_delta, 0), 1) AS HUGEINT) AS x
  FROM st JOIN cal USING (snap_id, instance_number)
),
v AS (
  SELECT sql_id, plan_hash_value, begin_interval_time, x,
         sign(disk_reads_delta) * ((2 * abs(CAST(disk_reads_delta AS HUGEINT)) + x) // (2 * x)) AS reads,
         sign(buffer_gets_delta) * ((2 * abs(CAST(buffer_gets_delta AS HUGEINT)) + x) // (2 * x)) AS gets,
         sign(physical_read_bytes_delta) * ((2 * abs(CAST(physical_read_bytes_delta AS HUGEINT)) + x * 1073741824) // (2 * x * 1073741824)) AS gib,
         CASE WHEN end_of_fetch_count_total = 1 THEN
           sign(rows_processed_delta) * ((2 * abs(CAST(rows_processed_delta AS HUGEINT)) + x) // (2 * x)) END AS rws,
         sign(elapsed_time_delta) * ((200 * abs(CAST(elapsed_time_delta AS HUGEINT)) + x * 1000000) // (2 * x * 1000000)) AS secs_h
  FROM r
),
g AS (
  SELECT sql_id, plan_hash_value,
         min(begin_interval_time) AS first_begin, max(begin_interval_time) AS last_begin,
         CAST(sum(x) AS BIGINT) AS executions,
         CAST(sum(reads) AS HUGEINT) AS s_reads, count(reads) AS n_reads,
         CAST(sum(gets) AS HUGEINT) AS s_gets, count(gets) AS n_gets,
         CAST(sum(gib) AS HUGEINT) AS s_gib, count(gib) AS n_gib,
         CAST(sum(rws) AS HUGEINT) AS s_rws, count(rws) AS n_rws,
         CAST(sum(secs_h) AS HUGEINT) AS s_secs, count(secs_h) AS n_secs,
         max(secs_h) AS max_secs_h
  FROM v GROUP BY sql_id, plan_hash_value
)
SELECT sql_id, plan_hash_value, first_begin, last_begin, executions,
       CAST(sign(s_reads) * ((200 * abs(s_reads) + n_reads) // (2 * nullif(n_reads, 0))) AS DOUBLE) / 100 AS mean_reads,
       CAST(sign(s_gets) * ((200 * abs(s_gets) + n_gets) // (2 * nullif(n_gets, 0))) AS DOUBLE) / 100 AS mean_gets,
       CAST(sign(s_gib) * ((200 * abs(s_gib) + n_gib) // (2 * nullif(n_gib, 0))) AS DOUBLE) / 100 AS mean_gib,
       CAST(sign(s_rws) * ((200 * abs(s_rws) + n_rws) // (2 * nullif(n_rws, 0))) AS DOUBLE) / 100 AS mean_rows,
       CAST(sign(s_secs) * ((200 * abs(s_secs) + 100 * n_secs) // (200 * nullif(n_secs, 0))) AS DOUBLE) / 100 AS mean_secs,
       CAST(max_secs_h AS DOUBLE) / 100 AS max_secs
FROM g
