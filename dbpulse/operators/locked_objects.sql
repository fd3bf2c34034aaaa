-- Tables locked by open transactions of the live sessions.
SELECT l.sid AS session_id, l.db_username, l.os_user_name, o.owner, o.object_name, o.object_type
FROM session_details l JOIN db_objects o ON o.object_id = l.id1
WHERE l.kind = 'LOCK' AND l.type = 'TM' AND l.xidsqn <> 0
