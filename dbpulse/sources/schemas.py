"""Declared schemas of the telemetry tables.

Every column is nullable.  Times are wall-clock ``timestamp_ntz``; ids,
counters, bytes and microseconds are ``bigint``; names and texts are
``string``.  Key columns identify a row: rows equal on them are copies.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"L": T.LongType(), "S": T.StringType(), "TS": T.TimestampNTZType(), "D": T.DoubleType()}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "session_samples": _schema(
        "sample_time:TS snap_id:L sample_id:L instance_number:L session_id:L session_serial_no:L "
        "session_state:S user_id:L sql_id:S is_sqlid_current:S sql_child_number:L "
        "sql_plan_hash_value:L sql_plan_line_id:L sql_exec_id:L sql_exec_start:TS event:S "
        "wait_class:S current_obj_no:L blocking_session:L blocking_session_serial_no:L module:S "
        "program:S client_id:S machine:S delta_read_io_requests:L delta_read_io_bytes:L "
        "tm_delta_time:L tm_delta_cpu_time:L tm_delta_db_time:L pga_allocated:L "
        "temp_space_allocated:L"),
    "snap_calendar": _schema(
        "snap_id:L instance_number:L startup_time:TS begin_interval_time:TS "
        "end_interval_time:TS snap_level:L"),
    "sqlstat_deltas": _schema(
        "snap_id:L instance_number:L sql_id:S plan_hash_value:L module:S parsing_schema_name:S "
        "optimizer_cost:L executions_delta:L end_of_fetch_count_total:L rows_processed_delta:L "
        "elapsed_time_delta:L cpu_time_delta:L iowait_delta:L buffer_gets_delta:L "
        "disk_reads_delta:L physical_read_bytes_delta:L io_offload_elig_bytes_delta:L "
        "io_offload_return_bytes_delta:L"),
    "sql_texts": _schema("sql_id:S sql_text:S command_type:L"),
    "plan_lines": _schema(
        "plan_source:S sql_id:S plan_hash_value:L child_number:L id:L parent_id:L depth:L "
        "operation:S options:S object_owner:S object_name:S object_type:S object_no:L "
        "cardinality:L cost:L last_starts:L last_output_rows:L timestamp:TS"),
    "bind_captures": _schema(
        "snap_id:L sql_id:S name:S position:L datatype_string:S was_captured:S "
        "last_captured:TS value_string:S"),
    "undo_intervals": _schema(
        "begin_time:TS end_time:TS instance_number:L undoblks:L txncount:L maxquerylen:L "
        "maxquerysqlid:S activeblks:L unexpiredblks:L ssolderrcnt:L nospaceerrcnt:L"),
    "segment_deltas": _schema(
        "snap_id:L instance_number:L obj_no:L dataobj_no:L logical_reads_delta:L "
        "physical_reads_delta:L physical_writes_delta:L db_block_changes_delta:L "
        "space_used_total:L space_allocated_total:L space_used_delta:L"),
    "wait_histogram": _schema(
        "snap_id:L instance_number:L event_name:S wait_class:S wait_time_milli:L wait_count:L"),
    "mod_captures": _schema(
        "capture_time:TS table_owner:S table_name:S partition_name:S inserts:L updates:L "
        "deletes:L timestamp:TS truncated:S"),
    "db_objects": _schema(
        "object_id:L owner:S object_name:S object_type:S table_name:S tablespace_name:S "
        "status:S temporary:S created:TS num_rows:L blocks:L bytes:L last_analyzed:TS"),
    "live_sessions": _schema(
        "saddr:S capture_time:TS instance_number:L sid:L serial_no:L status:S type:S "
        "username:S schemaname:S osuser:S machine:S program:S module:S sql_id:S "
        "sql_exec_start:TS prev_sql_id:S prev_exec_start:TS logon_time:TS "
        "client_identifier:S client_info:S event:S blocking_session:L row_wait_obj_no:L "
        "row_wait_file_no:L row_wait_block_no:L row_wait_row_no:L pga_alloc_mem:L"),
    "session_details": _schema(
        "instance_number:L sid:L kind:S type:S id1:L id2:L xidsqn:L db_username:S os_user_name:S "
        "statistic_no:L name:S display_name:S value:L"),
    "cursors": _schema("sql_id:S child_number:L sql_text:S parsing_schema_name:S first_load_time:S"),
    "table_stats_history": _schema(
        "owner:S table_name:S stats_update_time:TS num_rows:L blocks:L avg_row_len:L"),
    "file_space": _schema("file_id:L kind:S block_id:L tablespace_name:S bytes:L"),
}

# Columns that identify one row of each table; rows that agree on them are copies.
KEYS: dict[str, list[str]] = {
    "session_samples": ["instance_number", "sample_id", "session_id", "session_serial_no"],
    "snap_calendar": ["instance_number", "snap_id"],
    "sqlstat_deltas": ["instance_number", "plan_hash_value", "snap_id", "sql_id"],
    "sql_texts": ["sql_id"],
    "plan_lines": ["plan_source", "sql_id", "plan_hash_value", "child_number", "id"],
    "undo_intervals": ["begin_time", "instance_number"],
    "segment_deltas": ["instance_number", "obj_no", "snap_id"],
    "wait_histogram": ["event_name", "instance_number", "snap_id", "wait_time_milli"],
    "db_objects": ["object_id"],
    "live_sessions": ["saddr"],
}

# Columns a valid row must carry; a row missing any of them is quarantined on load.
REQUIRED: dict[str, list[str]] = {
    "session_samples": ["sample_time", "instance_number", "sample_id", "session_id",
                        "session_serial_no"],
    "snap_calendar": ["snap_id", "instance_number", "begin_interval_time"],
    "sqlstat_deltas": ["snap_id", "instance_number", "sql_id", "plan_hash_value"],
    "sql_texts": ["sql_id"],
    "plan_lines": ["plan_source", "sql_id", "plan_hash_value", "id"],
    "bind_captures": ["snap_id", "sql_id", "name"],
    "undo_intervals": ["begin_time", "instance_number"],
    "segment_deltas": ["snap_id", "instance_number", "obj_no"],
    "wait_histogram": ["snap_id", "instance_number", "event_name", "wait_time_milli"],
    "mod_captures": ["capture_time", "table_owner", "table_name"],
    "db_objects": ["object_id"],
    "live_sessions": ["saddr", "instance_number", "sid", "serial_no"],
    "session_details": ["instance_number", "sid", "kind"],
    "cursors": ["sql_id", "child_number"],
    "table_stats_history": ["owner", "table_name", "stats_update_time"],
    "file_space": ["file_id", "kind", "tablespace_name", "bytes"],
}

# Time column used to partition each curated table by day.
DAY_COLUMN: dict[str, str] = {
    "session_samples": "sample_time",
    "undo_intervals": "begin_time",
    "mod_captures": "capture_time",
}
