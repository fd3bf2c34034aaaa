-- Per-table deltas between consecutive distinct capture timestamps.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY table_owner, table_name, timestamp
                               ORDER BY inserts NULLS LAST, updates NULLS LAST, deletes NULLS LAST) AS rn
  FROM mod_captures WHERE timestamp IS NOT NULL
),
d AS (
  SELECT table_owner, table_name, timestamp AS capture_time,
         lag(timestamp) OVER w AS prev_time,
         inserts - lag(inserts) OVER w AS inserts_delta,
         updates - lag(updates) OVER w AS updates_delta,
         deletes - lag(deletes) OVER w AS deletes_delta
  FROM c WHERE rn = 1
  WINDOW w AS (PARTITION BY table_owner, table_name ORDER BY timestamp)
)
SELECT table_owner, table_name, capture_time, prev_time, inserts_delta, updates_delta, deletes_delta,
       CAST((200 * (epoch_us(capture_time) - epoch_us(prev_time)) + 3600000000) // 7200000000 AS DOUBLE) / 100 AS hours
FROM d WHERE prev_time IS NOT NULL
