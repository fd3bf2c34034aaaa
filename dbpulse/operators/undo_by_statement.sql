-- Undo blocks per credited statement over all instances.
SELECT CASE WHEN trim(maxquerysqlid, chr(32) || chr(9)) <> '' THEN trim(maxquerysqlid, chr(32) || chr(9)) END AS sql_id,
       min(begin_time) AS first_begin, max(begin_time) AS last_begin, count(*) AS intervals,
       CAST(sum(undoblks) AS BIGINT) AS undo_blocks
FROM undo_intervals GROUP BY 1
