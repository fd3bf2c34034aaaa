-- Open transactions with bounds on their start, reads and undo blocks.
WITH l AS (
  SELECT instance_number, sid, serial_no, username, type = 'BACKGROUND' AS recursive_est, capture_time,
         coalesce(least(prev_exec_start, sql_exec_start), logon_time) AS opened_est
  FROM live_sessions
),
s AS (
  SELECT instance_number, sid,
         sum(value) FILTER (name = 'session logical reads') AS logical_reads_est,
         sum(value) FILTER (name = 'physical reads') AS physical_reads_est,
         sum(value) FILTER (name = 'undo bytes written') AS undo_bytes
  FROM session_details WHERE kind = 'STATISTIC' GROUP BY instance_number, sid
),
t AS (
  SELECT d.instance_number, d.sid, l.serial_no, l.username, d.id1 AS undo_slot, d.xidsqn AS transaction_no,
         l.opened_est, l.capture_time, l.recursive_est
  FROM session_details d LEFT JOIN l USING (instance_number, sid)
  WHERE d.kind = 'LOCK' AND d.type = 'TX' AND d.xidsqn > 0
),
u AS (
  SELECT t.instance_number, t.undo_slot, t.transaction_no,
         sum(i.undoblks * (epoch_us(least(i.end_time, t.capture_time)) - epoch_us(greatest(i.begin_time, t.opened_est)))
             / (epoch_us(i.end_time) - epoch_us(i.begin_time))) AS instance_blocks
  FROM t JOIN undo_intervals i ON i.instance_number = t.instance_number
       AND i.begin_time < t.capture_time AND i.end_time > t.opened_est
  GROUP BY t.instance_number, t.undo_slot, t.transaction_no
)
SELECT t.instance_number, t.sid, t.serial_no, t.username, t.undo_slot, t.transaction_no, t.opened_est,
       CAST(s.logical_reads_est AS BIGINT) AS logical_reads_est, CAST(s.physical_reads_est AS BIGINT) AS physical_reads_est,
       least(s.undo_bytes / 8192.0, u.instance_blocks) AS undo_blocks_est, t.recursive_est
FROM t LEFT JOIN s USING (instance_number, sid) LEFT JOIN u USING (instance_number, undo_slot, transaction_no)
