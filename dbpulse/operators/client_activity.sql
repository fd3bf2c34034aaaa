-- Samples per statement, module, client and day-hour label over the last ten days of samples.
WITH s AS (
  SELECT DISTINCT * FROM session_samples
  WHERE sql_id IS NOT NULL AND module IS NOT NULL
    AND sample_time > (SELECT max(sample_time) FROM session_samples) - INTERVAL 10 DAY
)
SELECT sql_id, module, client_id, strftime(sample_time, '%d %H') AS label, count(*) AS samples
FROM s GROUP BY sql_id, module, client_id, strftime(sample_time, '%d %H')
