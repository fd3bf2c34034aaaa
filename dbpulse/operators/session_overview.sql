-- Current user sessions with current or previous statement and result-wide counts.
WITH s AS (
  SELECT CAST(l.sid AS VARCHAR) || ',' || CAST(l.serial_no AS VARCHAR) AS kill_key,
         l.instance_number,
         coalesce(l.sql_exec_start, l.prev_exec_start, l.logon_time) AS exec_start,
         l.status, l.username, l.osuser, l.program,
         coalesce(l.sql_id, l.prev_sql_id) AS sql_id,
         trim(coalesce(c.sql_text, p.sql_text), chr(32) || chr(9)) AS txt
  FROM live_sessions l
  LEFT JOIN sql_texts c ON c.sql_id = l.sql_id
  LEFT JOIN sql_texts p ON p.sql_id = l.prev_sql_id
  WHERE l.sql_id IS NOT NULL OR l.prev_sql_id IS NOT NULL
),
k AS (
  SELECT * FROM s
  WHERE osuser NOT IN ('svc_monitor') AND program NOT LIKE 'dbsrv@%(P%)'
    AND txt NOT IN ('select 1 from dual')
)
SELECT *,
       (SELECT count(*) FROM k) AS total_rows,
       (SELECT count(DISTINCT sql_id) FROM k) AS distinct_sql,
       (SELECT count(*) FROM k WHERE program = 'JDBC Thin Client') AS client_rows
FROM k
