-- Wait events (CPU as 'ON CPU') ranked by samples, each with its busiest statement.
WITH s AS (SELECT DISTINCT * FROM session_samples),
e AS (
  SELECT CASE WHEN session_state = 'ON CPU' THEN 'ON CPU' ELSE coalesce(event, 'Unknown') END AS event,
         CASE WHEN session_state = 'ON CPU' THEN 'ON CPU' ELSE coalesce(wait_class, 'Unknown') END AS wait_class,
         sql_id
  FROM s
),
per_sql AS (SELECT event, wait_class, sql_id, count(*) AS n FROM e GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event, wait_class ORDER BY n DESC, sql_id) AS rn
  FROM per_sql WHERE sql_id IS NOT NULL
),
per_event AS (SELECT event, wait_class, sum(n) AS samples FROM per_sql GROUP BY ALL),
tot AS (SELECT sum(samples) AS total FROM per_event)
SELECT p.event, p.wait_class, p.samples, CAST(p.samples AS DOUBLE) * 10.0 AS db_seconds,
       CAST((p.samples * 20000 + tot.total) // (2 * tot.total) AS DOUBLE) / 100.0 AS pct_activity,
       r.sql_id AS top_sql_id, r.n AS top_sql_samples
FROM per_event p CROSS JOIN tot
LEFT JOIN ranked r ON r.event = p.event AND r.wait_class = p.wait_class AND r.rn = 1
