-- Captured bind values, exact repeats once.
SELECT DISTINCT snap_id, sql_id, name, position, datatype_string, was_captured, last_captured, value_string
FROM bind_captures
