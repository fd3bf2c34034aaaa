-- Curated activity samples: blank text as NULL, exact repeats once, rows missing a key left out.
SELECT DISTINCT
       sample_time,
       snap_id,
       sample_id,
       instance_number,
       session_id,
       session_serial_no,
       CASE WHEN trim(session_state, chr(32) || chr(9)) <> '' THEN session_state END AS session_state,
       user_id,
       CASE WHEN trim(sql_id, chr(32) || chr(9)) <> '' THEN sql_id END AS sql_id,
       CASE WHEN trim(is_sqlid_current, chr(32) || chr(9)) <> '' THEN is_sqlid_current END AS is_sqlid_current,
       sql_child_number,
       sql_plan_hash_value,
       sql_plan_line_id,
       sql_exec_id,
       sql_exec_start,
       CASE WHEN trim(event, chr(32) || chr(9)) <> '' THEN event END AS event,
       CASE WHEN trim(wait_class, chr(32) || chr(9)) <> '' THEN wait_class END AS wait_class,
       current_obj_no,
       blocking_session,
       blocking_session_serial_no,
       CASE WHEN trim(module, chr(32) || chr(9)) <> '' THEN module END AS module,
       CASE WHEN trim(program, chr(32) || chr(9)) <> '' THEN program END AS program,
       CASE WHEN trim(client_id, chr(32) || chr(9)) <> '' THEN client_id END AS client_id,
       CASE WHEN trim(machine, chr(32) || chr(9)) <> '' THEN machine END AS machine,
       delta_read_io_requests,
       delta_read_io_bytes,
       tm_delta_time,
       tm_delta_cpu_time,
       tm_delta_db_time,
       pga_allocated,
       temp_space_allocated
FROM session_samples
WHERE sample_time IS NOT NULL AND instance_number IS NOT NULL AND sample_id IS NOT NULL
  AND session_id IS NOT NULL AND session_serial_no IS NOT NULL
