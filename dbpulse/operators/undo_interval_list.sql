-- Raw undo intervals credited to the statement with the most undo blocks.
WITH c AS (
  SELECT *, CASE WHEN trim(maxquerysqlid, chr(32) || chr(9)) <> '' THEN trim(maxquerysqlid, chr(32) || chr(9)) END AS st
  FROM undo_intervals
),
top AS (
  SELECT st FROM c WHERE st IS NOT NULL GROUP BY st ORDER BY sum(undoblks) DESC, st LIMIT 1
)
SELECT begin_time, end_time, instance_number, undoblks, txncount, maxquerylen, maxquerysqlid,
       activeblks, unexpiredblks, ssolderrcnt, nospaceerrcnt
FROM c WHERE st = (SELECT st FROM top)
