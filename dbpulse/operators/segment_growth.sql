-- Space of the object with the largest allocation at each snapshot of instance 2's calendar.
WITH cal AS (
  SELECT DISTINCT snap_id, begin_interval_time FROM snap_calendar WHERE instance_number = 2
),
seg AS (SELECT DISTINCT * FROM segment_deltas),
big AS (
  SELECT o.object_name FROM segment_deltas s JOIN db_objects o ON o.object_id = s.obj_no
  GROUP BY s.obj_no, o.object_name
  ORDER BY max(s.space_allocated_total) DESC NULLS LAST, o.object_name LIMIT 1
)
SELECT cal.begin_interval_time, seg.instance_number, seg.obj_no, seg.space_allocated_total,
       seg.space_used_total
FROM seg JOIN cal ON cal.snap_id = seg.snap_id
WHERE seg.obj_no IN (SELECT object_id FROM db_objects WHERE object_name = (SELECT object_name FROM big))
