-- Statistics that moved by more than 5% within the last week of updates.
WITH a AS (
  SELECT owner, table_name, stats_update_time, num_rows, blocks, avg_row_len
  FROM table_stats_history WHERE stats_update_time <= (SELECT max(stats_update_time) FROM table_stats_history) - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY owner, table_name ORDER BY stats_update_time DESC) = 1
),
b AS (
  SELECT owner, table_name, stats_update_time, num_rows, blocks, avg_row_len
  FROM table_stats_history WHERE stats_update_time <= (SELECT max(stats_update_time) FROM table_stats_history)
  QUALIFY row_number() OVER (PARTITION BY owner, table_name ORDER BY stats_update_time DESC) = 1
),
la AS (
  SELECT owner, table_name, unnest(['num_rows', 'blocks', 'avg_row_len']) AS statistic,
         unnest([CAST(num_rows AS DOUBLE), blocks, avg_row_len]) AS value1 FROM a
),
lb AS (
  SELECT owner, table_name, unnest(['num_rows', 'blocks', 'avg_row_len']) AS statistic,
         unnest([CAST(num_rows AS DOUBLE), blocks, avg_row_len]) AS value2 FROM b
),
j AS (
  SELECT owner, table_name, statistic, value1, value2, (value2 - value1) * 100.0 / nullif(abs(value1), 0) AS pct_change
  FROM la FULL JOIN lb USING (owner, table_name, statistic)
)
SELECT * FROM j
WHERE abs(pct_change) > 5 OR ((value1 IS NULL) <> (value2 IS NULL)) OR (value1 = 0 AND value2 <> 0)
