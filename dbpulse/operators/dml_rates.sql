-- Per table: total and mean hourly inserts, updates and deletes between consecutive captures.
WITH c AS (SELECT DISTINCT * FROM mod_captures WHERE timestamp IS NOT NULL),
d AS (
  SELECT table_owner, table_name, timestamp,
         row_number() OVER w AS n,
         inserts - lag(inserts) OVER w AS d_ins,
         updates - lag(updates) OVER w AS d_upd,
         deletes - lag(deletes) OVER w AS d_del,
         epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w AS gap_us
  FROM c
  WINDOW w AS (PARTITION BY table_owner, table_name
               ORDER BY timestamp, inserts ASC NULLS LAST, updates ASC NULLS LAST,
                        deletes ASC NULLS LAST)
),
r AS (
  SELECT *, sign(gap_us) * ((200 * abs(CAST(gap_us AS HUGEINT)) + 3600000000) // 7200000000) AS gap_h
  FROM d WHERE n > 1
),
g AS (
  SELECT table_owner, table_name, min(timestamp) AS first_time, max(timestamp) AS last_time,
         CAST(sum(d_ins) AS BIGINT) AS inserts, CAST(sum(d_upd) AS BIGINT) AS updates,
         CAST(sum(d_del) AS BIGINT) AS deletes,
         avg(CASE WHEN gap_h <> 0 THEN CAST(d_ins AS DOUBLE) * 100.0 / CAST(gap_h AS DOUBLE) END) AS ri,
         avg(CASE WHEN gap_h <> 0 THEN CAST(d_upd AS DOUBLE) * 100.0 / CAST(gap_h AS DOUBLE) END) AS ru,
         avg(CASE WHEN gap_h <> 0 THEN CAST(d_del AS DOUBLE) * 100.0 / CAST(gap_h AS DOUBLE) END) AS rd
  FROM r GROUP BY table_owner, table_name
),
t AS (
  SELECT owner, object_name, max(num_rows) AS num_rows FROM db_objects
  WHERE object_type = 'TABLE' GROUP BY owner, object_name
)
SELECT g.table_owner, g.table_name, g.first_time, g.last_time, g.inserts, g.updates, g.deletes,
       CAST(round(g.ri) AS DOUBLE) AS inserts_per_hour, CAST(round(g.ru) AS DOUBLE) AS updates_per_hour,
       CAST(round(g.rd) AS DOUBLE) AS deletes_per_hour, t.num_rows
FROM g LEFT JOIN t ON t.owner = g.table_owner AND t.object_name = g.table_name
