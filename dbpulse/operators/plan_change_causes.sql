-- Tables whose statistics were gathered between a statement's previous plan and its new one.
WITH p AS (
  SELECT s.sql_id, s.plan_hash_value, min(c.end_interval_time) AS appeared
  FROM sqlstat_deltas s JOIN snap_calendar c USING (snap_id, instance_number)
  GROUP BY s.sql_id, s.plan_hash_value
),
r AS (
  SELECT *, lag(plan_hash_value) OVER w AS previous_plan, lag(appeared) OVER w AS previous_appeared
  FROM p WINDOW w AS (PARTITION BY sql_id ORDER BY appeared, plan_hash_value)
),
t AS (
  SELECT DISTINCT l.sql_id, l.plan_hash_value, o.owner, o.table_name
  FROM plan_lines l JOIN db_objects o ON o.object_id = l.object_no
)
SELECT r.sql_id, r.plan_hash_value, t.owner, t.table_name, r.previous_plan, r.appeared,
       max(h.stats_update_time) AS gathered,
       (SELECT arg_max(struct_pack(n := b.num_rows), b.stats_update_time).n FROM table_stats_history b
        WHERE b.owner = t.owner AND b.table_name = t.table_name AND b.stats_update_time <= r.previous_appeared) AS num_rows_before,
       arg_max(struct_pack(n := h.num_rows), h.stats_update_time).n AS num_rows
FROM r JOIN t USING (sql_id, plan_hash_value)
JOIN table_stats_history h ON h.owner = t.owner AND h.table_name = t.table_name
     AND h.stats_update_time > r.previous_appeared AND h.stats_update_time <= r.appeared
WHERE r.previous_plan IS NOT NULL
GROUP BY r.sql_id, r.plan_hash_value, t.owner, t.table_name, r.previous_plan, r.appeared, r.previous_appeared
