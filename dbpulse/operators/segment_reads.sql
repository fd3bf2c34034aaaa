-- Logical and physical reads per object name, segment rows stamped by instance 2's calendar.
WITH cal AS (SELECT DISTINCT snap_id FROM snap_calendar WHERE instance_number = 2),
seg AS (SELECT DISTINCT * FROM segment_deltas)
SELECT o.object_name, CAST(sum(seg.logical_reads_delta) AS BIGINT) AS logical_reads,
       CAST(sum(seg.physical_reads_delta) AS BIGINT) AS physical_reads
FROM seg JOIN cal ON cal.snap_id = seg.snap_id
JOIN db_objects o ON o.object_id = seg.obj_no
GROUP BY o.object_name
