-- Sessions ranked by samples, with their main wait event and distinct statements.
WITH s AS (SELECT DISTINCT * FROM session_samples),
e AS (
  SELECT instance_number, session_id, session_serial_no, user_id, program, module, sql_id,
         CASE WHEN session_state = 'ON CPU' THEN 'ON CPU' ELSE coalesce(event, 'Unknown') END AS event
  FROM s
),
per_event AS (
  SELECT instance_number, session_id, session_serial_no, event, count(*) AS n
  FROM e GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_number, session_id, session_serial_no
                               ORDER BY n DESC, event) AS rn
  FROM per_event
),
per_session AS (
  SELECT instance_number, session_id, session_serial_no, max(user_id) AS user_id, max(program) AS program,
         max(module) AS module, count(*) AS samples, count(DISTINCT sql_id) AS statements
  FROM e GROUP BY ALL
),
tot AS (SELECT sum(samples) AS total FROM per_session)
SELECT p.instance_number, p.session_id, p.session_serial_no, p.user_id, p.program, p.module, p.samples,
       CAST(p.samples AS DOUBLE) * 10.0 AS db_seconds,
       CAST((p.samples * 20000 + tot.total) // (2 * tot.total) AS DOUBLE) / 100.0 AS pct_activity,
       p.statements, r.event AS top_event, r.n AS top_event_samples
FROM per_session p CROSS JOIN tot
JOIN ranked r ON r.instance_number = p.instance_number AND r.session_id = p.session_id
             AND r.session_serial_no = p.session_serial_no AND r.rn = 1
