-- Process memory per session with a program, in truncated KiB.
SELECT instance_number, sid, serial_no, coalesce(username, '(background)') AS username,
       module, program, pga_alloc_mem // 1024 AS memory_kb
FROM live_sessions WHERE program IS NOT NULL
