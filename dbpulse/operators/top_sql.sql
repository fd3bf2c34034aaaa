-- Top statements by total elapsed time in the 10:00-12:59 band, with text.
WITH cal AS (
  SELECT DISTINCT snap_id, instance_number, begin_interval_time
  FROM snap_calendar
  WHERE hour(begin_interval_time) BETWEEN 10 AND 12
),
st AS (
  SELECT DISTINCT snap_id, instance_number, sql_id, plan_hash_value,
         elapsed_time_delta, executions_delta, cpu_time_delta, iowait_delta
  FROM sqlstat_deltas
),
agg AS (
  SELECT st.sql_id,
         CAST(sum(elapsed_time_delta) AS HUGEINT) AS e,
         CAST(sum(executions_delta) AS BIGINT) AS x,
         CAST(sum(cpu_time_delta) AS BIGINT) AS cpu_us,
         CAST(sum(iowait_delta) AS BIGINT) AS iowait_us
  FROM st JOIN cal USING (snap_id, instance_number)
  GROUP BY st.sql_id
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY e DESC NULLS LAST, sql_id) AS rnk FROM agg
)
SELECT CAST(rnk AS BIGINT) AS rank, r.sql_id,
       CAST((2 * e + 1000000) // 2000000 AS DOUBLE) AS elapsed_s,
       CAST((200 * e + 1000000 * coalesce(nullif(x, 0), 1)) // (2000000 * coalesce(nullif(x, 0), 1)) AS DOUBLE) / 100 AS s_per_exec,
       x AS executions, cpu_us, iowait_us,
       substr(trim(t.sql_text, chr(32) || chr(9)), 1, 1000) AS sql_text
FROM ranked r LEFT JOIN sql_texts t ON t.sql_id = r.sql_id
WHERE rnk <= 15
ORDER BY rnk
