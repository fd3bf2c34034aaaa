-- Text of every statement seen in the samples or live sessions, from the archive or else from the cursor cache.
WITH ids AS (
  SELECT DISTINCT sql_id FROM (
    SELECT sql_id FROM session_samples UNION ALL SELECT sql_id FROM live_sessions
  ) WHERE sql_id IS NOT NULL
), cached AS (SELECT sql_id, max(sql_text) AS sql_text FROM cursors GROUP BY sql_id)
SELECT ids.sql_id, trim(coalesce(t.sql_text, c.sql_text), chr(32) || chr(9)) AS sql_text,
       CASE WHEN t.sql_text IS NOT NULL THEN 'history' WHEN c.sql_text IS NOT NULL THEN 'cursor' END AS source
FROM ids LEFT JOIN sql_texts t ON t.sql_id = ids.sql_id LEFT JOIN cached c ON c.sql_id = ids.sql_id
