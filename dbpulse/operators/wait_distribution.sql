-- Per hour and storage read event: percent of waits per bucket (1..512 ms) and mean wait.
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
  SELECT hour, event_name, sum(n) AS t, sum(n * wait_time_milli) AS w,
         sum(n) FILTER (WHERE wait_time_milli = 1) AS c1,
         sum(n) FILTER (WHERE wait_time_milli = 2) AS c2,
         sum(n) FILTER (WHERE wait_time_milli = 4) AS c4,
         sum(n) FILTER (WHERE wait_time_milli = 8) AS c8,
         sum(n) FILTER (WHERE wait_time_milli = 16) AS c16,
         sum(n) FILTER (WHERE wait_time_milli = 32) AS c32,
         sum(n) FILTER (WHERE wait_time_milli = 64) AS c64,
         sum(n) FILTER (WHERE wait_time_milli = 128) AS c128,
         sum(n) FILTER (WHERE wait_time_milli = 256) AS c256,
         sum(n) FILTER (WHERE wait_time_milli = 512) AS c512
  FROM h GROUP BY hour, event_name
)
SELECT hour, event_name,
  CAST((20000 * c1 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_1,
  CAST((20000 * c2 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_2,
  CAST((20000 * c4 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_4,
  CAST((20000 * c8 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_8,
  CAST((20000 * c16 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_16,
  CAST((20000 * c32 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_32,
  CAST((20000 * c64 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_64,
  CAST((20000 * c128 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_128,
  CAST((20000 * c256 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_256,
  CAST((20000 * c512 + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS pct_512,
  CAST((200 * w + t) // (2 * nullif(t, 0)) AS DOUBLE) / 100 AS mean_ms
FROM g
