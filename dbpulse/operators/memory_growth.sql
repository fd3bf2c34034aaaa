-- Summed positive per-session growth of process memory and temp space per statement and start.
WITH s AS (
  SELECT DISTINCT * FROM session_samples WHERE is_sqlid_current = 'Y' AND sql_id IS NOT NULL
),
w AS (
  SELECT sql_id, sql_exec_start, sample_time, pga_allocated, temp_space_allocated,
         row_number() OVER ws AS rn,
         pga_allocated - lag(pga_allocated) OVER ws AS dp,
         temp_space_allocated - lag(temp_space_allocated) OVER ws AS dt
  FROM s
  WINDOW ws AS (PARTITION BY instance_number, session_id, session_serial_no ORDER BY sample_time, sample_id)
),
g AS (
  SELECT sql_id, sql_exec_start, sample_time,
         CASE WHEN rn = 1 THEN pga_allocated - pga_allocated ELSE dp END AS gp,
         CASE WHEN rn = 1 THEN temp_space_allocated - temp_space_allocated ELSE dt END AS gt
  FROM w
)
SELECT sql_id, sql_exec_start,
       CAST(sum(CASE WHEN gp IS NOT NULL THEN greatest(gp, 0) END) AS DOUBLE) / 1048576 AS pga_growth_mib,
       CAST(sum(CASE WHEN gt IS NOT NULL THEN greatest(gt, 0) END) AS DOUBLE) / 1048576 AS temp_growth_mib,
       max(sample_time) AS last_sample_time
FROM g GROUP BY sql_id, sql_exec_start
