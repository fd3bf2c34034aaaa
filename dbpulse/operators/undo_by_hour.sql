-- Undo intervals and blocks per credited statement and hour.
SELECT CASE WHEN trim(maxquerysqlid, chr(32) || chr(9)) <> '' THEN trim(maxquerysqlid, chr(32) || chr(9)) END AS sql_id,
       date_trunc('hour', begin_time) AS hour, count(*) AS intervals,
       CAST(sum(undoblks) AS BIGINT) AS undo_blocks
FROM undo_intervals GROUP BY 1, 2
