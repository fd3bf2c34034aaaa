-- Tables with temporary flag and last analysis time.
SELECT object_id, owner, object_name AS table_name, temporary, last_analyzed
FROM db_objects WHERE object_type = 'TABLE'
