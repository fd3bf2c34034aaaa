-- The capture log after all batches: one row per distinct capture.
SELECT DISTINCT capture_time, table_owner, table_name, partition_name, inserts, updates, deletes,
       timestamp, truncated
FROM mod_captures
