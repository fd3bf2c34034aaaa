-- Table locks in open transactions, with their session's statements and the row it waits for.
WITH texts AS (SELECT sql_id, max(sql_text) AS sql_text FROM cursors GROUP BY sql_id)
SELECT l.sid AS session_id, s.serial_no, o.object_name, s.client_identifier, s.sql_id, c1.sql_text,
       s.prev_sql_id, c2.sql_text AS prev_sql_text, s.row_wait_obj_no, s.row_wait_file_no,
       s.row_wait_block_no, s.row_wait_row_no
FROM session_details l
JOIN db_objects o ON o.object_id = l.id1
JOIN live_sessions s ON s.instance_number = l.instance_number AND s.sid = l.sid
LEFT JOIN texts c1 ON c1.sql_id = s.sql_id
LEFT JOIN texts c2 ON c2.sql_id = s.prev_sql_id
WHERE l.kind = 'LOCK' AND l.type = 'TM' AND l.xidsqn <> 0
