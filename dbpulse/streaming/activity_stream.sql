-- Activity per hour window, statement and plan over all samples (the batch form of the stream).
WITH s AS (SELECT DISTINCT * FROM session_samples)
SELECT date_trunc('hour', sample_time) AS window_start,
       date_trunc('hour', sample_time) + INTERVAL 1 HOUR AS window_end,
       s.sql_id, s.sql_plan_hash_value, count(*) AS samples, CAST(count(*) AS DOUBLE) / 5 AS load,
       min(sql_exec_start) AS first_exec_start, max(sample_time) AS last_sample_time,
       max(client_id) AS client_id, max(program) AS program, max(module) AS module,
       max(t.sql_text) AS sql_text
FROM s LEFT JOIN sql_texts t ON t.sql_id = s.sql_id
GROUP BY date_trunc('hour', sample_time), s.sql_id, s.sql_plan_hash_value
