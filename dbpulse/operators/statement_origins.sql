-- Statements loaded into the cursor cache since two months before the month of the last sample.
WITH c AS (
  SELECT *, strptime(first_load_time, '%Y-%m-%d/%H:%M:%S') AS loaded_at FROM cursors
),
m AS (SELECT DISTINCT sql_id, machine FROM session_samples WHERE machine IS NOT NULL)
SELECT DISTINCT c.parsing_schema_name, c.sql_id, c.loaded_at, m.machine,
       trim(c.sql_text, chr(32) || chr(9)) AS sql_text
FROM c JOIN m ON m.sql_id = c.sql_id
WHERE c.loaded_at >= (
  SELECT date_add(date_trunc('month', CAST(max(sample_time) AS DATE)), INTERVAL (-2) MONTH) FROM session_samples)
