-- Average active sessions per hour, instance and wait class (10-second samples).
WITH s AS (SELECT DISTINCT * FROM session_samples)
SELECT date_trunc('hour', sample_time) AS hour, instance_number,
       CASE WHEN session_state = 'ON CPU' THEN 'ON CPU' ELSE coalesce(wait_class, 'Unknown') END AS wait_class,
       count(*) AS samples, CAST(count(*) AS DOUBLE) * 10.0 / 3600.0 AS avg_active_sessions
FROM s
GROUP BY 1, 2, 3
