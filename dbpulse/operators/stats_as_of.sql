-- Each table's statistics in force at the latest update of any.
SELECT owner, table_name, stats_update_time, num_rows, blocks, avg_row_len
FROM table_stats_history WHERE stats_update_time <= (SELECT max(stats_update_time) FROM table_stats_history)
QUALIFY row_number() OVER (PARTITION BY owner, table_name ORDER BY stats_update_time DESC) = 1
