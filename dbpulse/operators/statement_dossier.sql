-- One row per statement seen anywhere, with its cost and the event, module and object of most of its samples.
WITH s AS (
  SELECT DISTINCT instance_number, sample_id, session_id, session_serial_no, blocking_session, current_obj_no, sql_id,
         CASE WHEN trim(event, chr(32) || chr(9)) <> '' THEN event ELSE 'ON CPU' END AS event,
         CASE WHEN trim(module, chr(32) || chr(9)) <> '' THEN module END AS module
  FROM session_samples WHERE trim(sql_id, chr(32) || chr(9)) <> ''
),
o AS (SELECT s.sql_id, object_name FROM s JOIN db_objects ON object_id = current_obj_no WHERE object_name IS NOT NULL),
e1 AS (SELECT sql_id, event FROM s GROUP BY sql_id, event
       QUALIFY row_number() OVER (PARTITION BY sql_id ORDER BY count(*) DESC, event) = 1),
m1 AS (SELECT sql_id, module FROM s WHERE module IS NOT NULL GROUP BY sql_id, module
       QUALIFY row_number() OVER (PARTITION BY sql_id ORDER BY count(*) DESC, module) = 1),
o1 AS (SELECT sql_id, object_name FROM o GROUP BY sql_id, object_name
       QUALIFY row_number() OVER (PARTITION BY sql_id ORDER BY count(*) DESC, object_name) = 1),
a AS (SELECT sql_id, count(*) AS samples, count(blocking_session) AS blocked FROM s GROUP BY sql_id),
d AS (SELECT sql_id, count(DISTINCT plan_hash_value) AS plans, sum(executions_delta) AS executions,
             sum(elapsed_time_delta) / 1e6 AS elapsed_s
      FROM (SELECT DISTINCT * FROM sqlstat_deltas) GROUP BY sql_id),
ids AS (SELECT sql_id FROM a UNION SELECT sql_id FROM d UNION SELECT sql_id FROM sql_texts)
SELECT ids.sql_id, t.sql_text, coalesce(plans, 0) AS plans, executions, elapsed_s, coalesce(samples, 0) AS samples,
       coalesce(blocked, 0) AS blocked_samples, e1.event AS main_event, m1.module AS main_module,
       o1.object_name AS main_object
FROM ids LEFT JOIN a USING (sql_id) LEFT JOIN d USING (sql_id) LEFT JOIN sql_texts t USING (sql_id)
LEFT JOIN e1 USING (sql_id) LEFT JOIN m1 USING (sql_id) LEFT JOIN o1 USING (sql_id)
WHERE ids.sql_id IS NOT NULL
