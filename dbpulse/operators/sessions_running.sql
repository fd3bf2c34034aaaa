-- Kill keys of sessions currently running any statement.
SELECT instance_number, sid, serial_no, sql_id, status,
       CAST(sid AS VARCHAR) || ',' || CAST(serial_no AS VARCHAR) AS kill_key
FROM live_sessions WHERE sql_id IS NOT NULL
