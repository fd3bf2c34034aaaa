-- Holders of table locks on the object that most sessions lock.
WITH l AS (SELECT * FROM session_details WHERE kind = 'LOCK' AND type = 'TM'),
top AS (
  SELECT o.object_name FROM (SELECT id1, count(*) AS n FROM l GROUP BY id1) x
  JOIN db_objects o ON o.object_id = x.id1 ORDER BY n DESC, o.object_name LIMIT 1
)
SELECT l.instance_number, l.sid, s.serial_no, s.username, s.osuser, s.program, s.module, s.status,
       l.type, l.id1, o1.object_name AS id1_name, l.id2, o2.object_name AS id2_name
FROM l JOIN live_sessions s ON s.instance_number = l.instance_number AND s.sid = l.sid
LEFT JOIN db_objects o1 ON o1.object_id = l.id1
LEFT JOIN db_objects o2 ON o2.object_id = l.id2
WHERE l.id1 IN (SELECT object_id FROM db_objects WHERE object_name = upper((SELECT object_name FROM top)))
