-- Hourly mean storage read waits from per-snapshot differences of the running counts.
WITH d AS (
  SELECT snap_id, instance_number, event_name, wait_time_milli, wait_count,
         lag(wait_count) OVER (PARTITION BY instance_number, event_name, wait_time_milli ORDER BY snap_id) AS prev
  FROM wait_histogram
  WHERE event_name IN ('cell single block physical read', 'cell list of blocks physical read',
                       'cell multiblock physical read')
),
dd AS (
  SELECT snap_id, instance_number, event_name, wait_time_milli,
         CAST(CASE WHEN wait_count < prev THEN wait_count ELSE wait_count - prev END AS HUGEINT) AS n
  FROM d WHERE prev IS NOT NULL
),
cal AS (
  SELECT DISTINCT snap_id, instance_number, date_trunc('hour', begin_interval_time) AS hour FROM snap_calendar
),
g AS (
  SELECT cal.hour, dd.event_name, sum(dd.n * dd.wait_time_milli) AS w, sum(dd.n) AS t
  FROM dd JOIN cal USING (snap_id, instance_number) GROUP BY cal.hour, dd.event_name
)
SELECT hour,
  max(CASE WHEN event_name = 'cell single block physical read' THEN CAST(sign(w) * ((200 * abs(w) + abs(t)) // (2 * nullif(abs(t), 0))) * sign(t) AS DOUBLE) / 100 END) AS single_block_ms,
  max(CASE WHEN event_name = 'cell list of blocks physical read' THEN CAST(sign(w) * ((200 * abs(w) + abs(t)) // (2 * nullif(abs(t), 0))) * sign(t) AS DOUBLE) / 100 END) AS block_list_ms,
  max(CASE WHEN event_name = 'cell multiblock physical read' THEN CAST(sign(w) * ((200 * abs(w) + abs(t)) // (2 * nullif(abs(t), 0))) * sign(t) AS DOUBLE) / 100 END) AS multiblock_ms
FROM g GROUP BY hour
