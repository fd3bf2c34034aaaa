-- Statistics versions of the table name with the most of them.
SELECT * FROM table_stats_history WHERE table_name = (
  SELECT table_name FROM table_stats_history GROUP BY table_name ORDER BY count(*) DESC, table_name LIMIT 1)
