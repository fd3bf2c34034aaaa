-- Samples per statement and object name during the last day of samples.
WITH s AS (
  SELECT DISTINCT * FROM session_samples
  WHERE sql_id IS NOT NULL
    AND sample_time > (SELECT max(sample_time) FROM session_samples) - INTERVAL 1 DAY
)
SELECT s.sql_id, o.object_name, count(*) AS samples
FROM s LEFT JOIN db_objects o ON o.object_id = s.current_obj_no
GROUP BY s.sql_id, o.object_name
