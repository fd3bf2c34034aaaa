-- The five statements with the most samples in each hour, with their share of the hour.
WITH s AS (SELECT DISTINCT * FROM session_samples),
per_sql AS (
  SELECT date_trunc('hour', sample_time) AS hour, sql_id, count(*) AS samples FROM s GROUP BY ALL
),
h AS (SELECT *, sum(samples) OVER (PARTITION BY hour) AS hour_samples FROM per_sql),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY samples DESC, sql_id) AS rank
  FROM h WHERE sql_id IS NOT NULL
)
SELECT hour, rank, sql_id, samples,
       CAST((samples * 20000 + hour_samples) // (2 * hour_samples) AS DOUBLE) / 100.0 AS pct_of_hour,
       CAST(samples AS DOUBLE) * 10.0 / 3600.0 AS avg_active_sessions
FROM r WHERE rank <= 5
