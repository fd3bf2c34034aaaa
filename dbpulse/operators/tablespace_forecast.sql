-- Days until each tablespace is full at the measured growth of its segments.
WITH s AS (
  SELECT obj_no, snap_id, max(space_used_total) AS size FROM segment_deltas
  WHERE space_used_total IS NOT NULL GROUP BY ALL
),
g AS (
  SELECT o.tablespace_name, sum(growth) AS growth FROM (
    SELECT obj_no, max_by(size, snap_id) - min_by(size, snap_id) AS growth FROM s GROUP BY obj_no
  ) x JOIN db_objects o ON o.object_id = x.obj_no GROUP BY o.tablespace_name
),
d AS (SELECT epoch_us(max(begin_interval_time) - min(begin_interval_time)) / 86400e6 AS days FROM snap_calendar),
t AS (
  SELECT f.tablespace_name, coalesce(sum(bytes) FILTER (kind = 'FILE'), 0) / 1048576 AS total_mib,
         coalesce(sum(bytes) FILTER (kind = 'FREE'), 0) / 1048576 AS free_mib
  FROM file_space f GROUP BY ALL HAVING bool_or(kind = 'FILE')
),
r AS (
  SELECT t.*, coalesce(g.growth / 1048576 / (SELECT days FROM d), 0) AS growth_mib_per_day
  FROM t LEFT JOIN g ON g.tablespace_name = t.tablespace_name
)
SELECT *, CASE WHEN growth_mib_per_day > 0 THEN free_mib / growth_mib_per_day END AS days_to_full FROM r
