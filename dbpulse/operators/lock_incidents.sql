-- Lock waits on an object, joined while at most 15 minutes lie between them.
WITH w AS (
  SELECT DISTINCT s.instance_number, s.sample_id, s.session_id, s.session_serial_no, s.sample_time,
         s.current_obj_no AS object_id, s.blocking_session, s.blocking_session_serial_no
  FROM session_samples s JOIN db_objects o ON o.object_id = s.current_obj_no WHERE s.blocking_session IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN sample_time - lag(sample_time) OVER (PARTITION BY object_id ORDER BY sample_time)
                      <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS opens FROM w
),
n AS (SELECT *, sum(opens) OVER (PARTITION BY object_id ORDER BY sample_time ROWS UNBOUNDED PRECEDING) AS i FROM f),
m AS (
  SELECT object_id, i, blocking_session, blocking_session_serial_no FROM n
  GROUP BY object_id, i, blocking_session, blocking_session_serial_no
  QUALIFY row_number() OVER (PARTITION BY object_id, i ORDER BY count(*) DESC, blocking_session,
                             blocking_session_serial_no NULLS FIRST) = 1
),
a AS (
  SELECT object_id, i, min(sample_time) AS start_time, max(sample_time) AS end_time, count(*) AS samples,
         count(DISTINCT (instance_number, session_id, session_serial_no)) AS waiting_sessions
  FROM n GROUP BY ALL
)
SELECT a.object_id, start_time, end_time, o.owner, o.object_name, samples, waiting_sessions, m.blocking_session,
       m.blocking_session_serial_no
FROM a JOIN m USING (object_id, i) JOIN db_objects o ON o.object_id = a.object_id
