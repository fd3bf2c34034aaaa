-- Used, free and total MiB per tablespace, from data files and the free extents in them.
WITH t AS (
  SELECT tablespace_name, (2 * sum(bytes) FILTER (kind = 'FILE') + 1048576) // 2097152 AS total_mib,
         coalesce((2 * sum(bytes) FILTER (kind = 'FREE') + 1048576) // 2097152, 0) AS free_mib
  FROM file_space GROUP BY tablespace_name HAVING bool_or(kind = 'FILE')
)
SELECT tablespace_name, total_mib - free_mib AS used_mib, free_mib, total_mib,
       CAST((2 * free_mib * 100 + total_mib) // nullif(2 * total_mib, 0) AS DOUBLE) AS pct_free,
       sum(total_mib - free_mib) OVER () / 1024.0 AS all_used_gib
FROM t
