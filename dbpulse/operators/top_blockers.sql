-- Blocking sessions behind row-lock waits on ORD_HDR, matched to the blocker's sample.
WITH s AS (SELECT DISTINCT * FROM session_samples),
w AS (
  SELECT s.* FROM s
  WHERE s.event = 'enq: TX - row lock contention'
    AND s.current_obj_no IN (SELECT object_id FROM db_objects WHERE object_name = 'ORD_HDR')
),
j AS (
  SELECT w.blocking_session, w.blocking_session_serial_no, b.client_id, b.module, b.sql_id,
         w.session_id AS w_sid, w.session_serial_no AS w_ser, w.sample_id AS w_sample
  FROM w LEFT JOIN s b
    ON b.session_id = w.blocking_session AND b.session_serial_no = w.blocking_session_serial_no
   AND b.snap_id = w.snap_id AND b.sample_id = w.sample_id
   AND w.sample_time BETWEEN w.sql_exec_start AND b.sample_time
),
g AS (
  SELECT blocking_session, blocking_session_serial_no, client_id, module, sql_id,
         count(DISTINCT (w_sid, w_ser)) AS sessions, count(DISTINCT w_sample) AS samples
  FROM j
  GROUP BY blocking_session, blocking_session_serial_no, client_id, module, sql_id
  HAVING count(*) > 1
)
SELECT g.*, substr(trim(t.sql_text, chr(32) || chr(9)), 1, 4000) AS sql_text
FROM g LEFT JOIN sql_texts t ON t.sql_id = g.sql_id
