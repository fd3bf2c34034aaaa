-- MiB per owner, tablespace and segment name.
SELECT owner, tablespace_name, object_name, CAST(sum(bytes) AS DOUBLE) / 1048576 AS mib
FROM db_objects GROUP BY owner, tablespace_name, object_name
