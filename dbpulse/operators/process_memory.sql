-- Total allocated process memory in MiB.
SELECT CAST(sum(pga_alloc_mem) AS DOUBLE) / 1048576 AS pga_mib FROM live_sessions
