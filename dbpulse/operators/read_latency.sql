-- Hourly mean wait of the three storage read events, side by side (counts as stored).
WITH cal AS (
  SELECT DISTINCT snap_id, instance_number, date_trunc('hour', begin_interval_time) AS hour FROM snap_calendar
),
h AS (
  SELECT cal.hour, w.event_name, w.wait_time_milli, CAST(w.wait_count AS HUGEINT) AS n
  FROM wait_histogram w JOIN cal USING (snap_id, instance_number)
  WHERE w.event_name IN ('cell single block physical read', 'cell list of blocks physical read',
                         'cell multiblock physical read')
),
g AS (
  SELECT hour, event_name, sum(n * wait_time_milli) AS w, sum(n) AS t FROM h GROUP BY hour, event_name
)
SELECT hour,
  max(CASE WHEN event_name = 'cell single block physical read' THEN CAST((200 * w + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 END) AS single_block_ms,
  max(CASE WHEN event_name = 'cell list of blocks physical read' THEN CAST((200 * w + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 END) AS block_list_ms,
  max(CASE WHEN event_name = 'cell multiblock physical read' THEN CAST((200 * w + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 END) AS multiblock_ms
FROM g GROUP BY hour
