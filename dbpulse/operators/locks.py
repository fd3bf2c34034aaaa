"""Reports over one capture of the live lock, transaction, statistic and cursor views.

Each takes the exported views as DataFrames (column names lower-cased,
``#`` written ``_no``):

* ``session_details``: locks (kind 'LOCK') and statistics (kind 'STATISTIC') of the live sessions
* ``object_locks``: session_id, object_id, xidsqn, db_username, os_user_name
* ``locks``: instance_number, sid, type, id1, id2
* ``sort_usage``: session_addr, user, tablespace, contents, extents, blocks
* ``parameters``: name, value
* ``cursors``: sql_id, child_number, sql_text, parsing_schema_name, first_load_time (text)
* ``long_ops``: sid, sql_id, start_time, sofar, totalwork and any other columns
* ``objects``: object_id, owner, object_name, object_type
* ``sessions``: the live-session capture (the ``live_sessions`` table)

Lookups of statement text reduce the cursor cache to one text per
statement first, so a statement with several cached cursors never repeats
a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.expressions import trim_blanks, ts_lit
from dbpulse.operators.common import MIB
from dbpulse.operators.periods import shared_time
from dbpulse.operators.sessions import kill_key


def cursor_text(cursors: DataFrame) -> DataFrame:
    """One text per statement from the cursor cache (the largest, so the choice is stable)."""
    return cursors.groupBy("sql_id").agg(F.max("sql_text").alias("sql_text"))


def table_locks(session_details: DataFrame) -> DataFrame:
    """Locks on tables in the form of ``object_locks``; a lock still waited for has transaction number 0."""
    return session_details.where("kind = 'LOCK' and type = 'TM'").select(
        "instance_number", F.col("sid").alias("session_id"), F.col("id1").alias("object_id"), "xidsqn",
        "db_username", "os_user_name")


def locked_objects(object_locks: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects locked by open transactions: session, database and OS user, owner, name, type."""
    locks = object_locks.where(F.col("xidsqn") != 0)
    return locks.join(objects, "object_id", "inner").select(
        "session_id", "db_username", "os_user_name", "owner", "object_name", "object_type",
    ).orderBy("session_id", "owner", "object_name")


def lock_details(object_locks: DataFrame, objects: DataFrame, sessions: DataFrame,
                 cursors: DataFrame) -> DataFrame:
    """Object locks in open transactions with client, current and previous statement text.

    The awaited row address is the session's row-wait object, file, block
    and row.  When the locks carry an
    ``instance_number`` (locks gathered across a cluster), sessions are
    matched on instance and sid, otherwise on sid alone.
    """
    instance = ["instance_number"] if "instance_number" in object_locks.columns else []
    session_key = [*instance, "session_id"]
    locks = object_locks.where(F.col("xidsqn") != 0).select(*session_key, "object_id")
    s = sessions.select(*instance, F.col("sid").alias("session_id"), "serial_no", "client_identifier",
                        "sql_id", "prev_sql_id", "row_wait_obj_no", "row_wait_file_no", "row_wait_block_no",
                        "row_wait_row_no")
    held = locks.join(objects.select("object_id", "object_name"), "object_id").join(s, session_key)
    # Texts of the locked sessions' statements alone, looked up once for both.
    used = held.select(F.explode(F.array("sql_id", "prev_sql_id")).alias("sql_id")).distinct()
    texts = cursor_text(cursors.join(used, "sql_id", "left_semi"))
    cur = texts.withColumnRenamed("sql_id", "c_id")
    prev = texts.select(F.col("sql_id").alias("p_id"), F.col("sql_text").alias("prev_sql_text"))
    out = (held.join(cur, F.col("sql_id") == F.col("c_id"), "left")
           .join(prev, F.col("prev_sql_id") == F.col("p_id"), "left"))
    return out.select(
        "session_id", "serial_no", "object_name", "client_identifier", "sql_id", "sql_text",
        "prev_sql_id", "prev_sql_text", "row_wait_obj_no", "row_wait_file_no", "row_wait_block_no",
        "row_wait_row_no",
    ).orderBy("session_id", "object_name")


def lock_holders(locks: DataFrame, sessions: DataFrame, objects: DataFrame,
                 object_names: Sequence[str] | Column, lock_type: str = "TO") -> DataFrame:
    """Sessions holding a lock of ``lock_type`` on the named objects, both lock ids resolved.

    Names are upper-cased before matching; ``id1`` must be the object id of
    one of them.  ``object_names`` may also be one name as a Column, such as
    a scalar subquery.
    """
    if isinstance(object_names, Column):
        named = F.col("object_name") == F.upper(object_names)
    else:
        named = F.col("object_name").isin([n.upper() for n in object_names])
    wanted = objects.where(named).select(F.col("object_id").alias("id1"))
    held = locks.where(F.col("type") == lock_type).join(wanted, "id1", "left_semi")
    names = objects.select("object_id", "object_name")
    o1 = names.select(F.col("object_id").alias("id1"), F.col("object_name").alias("id1_name"))
    o2 = names.select(F.col("object_id").alias("id2"), F.col("object_name").alias("id2_name"))
    s = sessions.select("instance_number", "sid", "serial_no", "username", "osuser", "program",
                        "module", "status")
    return (held.join(s, ["instance_number", "sid"], "inner")
            .join(o1, "id1", "left").join(o2, "id2", "left")
            .select("instance_number", "sid", "serial_no", "username", "osuser", "program", "module",
                    "status", "type", "id1", "id1_name", "id2", "id2_name")
            .orderBy("instance_number", "sid"))


def busiest_session(session_details: DataFrame) -> tuple[Column, Column]:
    """Instance and sid of the session with the largest single statistic, as scalars (ties to the lowest)."""
    top = session_details.where("kind = 'STATISTIC'").select(F.min_by(
        F.struct("instance_number", "sid"),
        F.struct(-F.coalesce("value", F.lit(0)), "instance_number", "sid")).alias("s"))
    return top.select("s.instance_number").scalar(), top.select("s.sid").scalar()


def session_statistics(session_details: DataFrame, instance_number: int | Column, sid: int | Column) -> DataFrame:
    """Sum of each statistic by display name for one session, largest first (NULL last).

    Statistics without a display name are left out.
    """
    return (session_details.where((F.col("kind") == "STATISTIC") & F.col("display_name").isNotNull())
            .where((F.col("instance_number") == instance_number) & (F.col("sid") == sid))
            .groupBy("display_name").agg(F.sum("value").alias("value"))
            .orderBy(F.col("value").desc_nulls_last(), "display_name"))


def session_undo(session_details: DataFrame, sessions: DataFrame, undo_intervals: DataFrame,
                 sid: int | None = None, block_size: int = 8192) -> DataFrame:
    """Open transactions: undo slot and number, with estimates of their start, I/O and undo blocks.

    An open transaction shows as a lock of type 'TX' with a number.  What it
    did by itself isn't exported, so columns ending in _est give bounds from
    what is: it began with the earlier of its session's last two statements
    (at logon without any), its reads are its session's since logon, and its
    undo is no more than its session has written since logon, nor than its
    instance wrote since the transaction began.  recursive_est marks
    transactions of background sessions.
    """
    key = ["instance_number", "sid"]

    def statistic(name: str) -> Column:
        return F.sum(F.when((F.col("kind") == "STATISTIC") & (F.col("name") == name), F.col("value")))

    chosen = session_details if sid is None else session_details.where(F.col("sid") == sid)
    totals = chosen.groupBy(*key).agg(
        statistic("session logical reads").alias("logical_reads_est"), statistic("physical reads").alias("physical_reads_est"),
        statistic("undo bytes written").alias("undo_bytes"))
    live = sessions.select(
        *key, "serial_no", "username", (F.col("type") == "BACKGROUND").alias("recursive_est"),
        F.coalesce(F.least("prev_exec_start", "sql_exec_start"), "logon_time").alias("begin_time"),
        F.col("capture_time").alias("end_time"))
    held = chosen.where("kind = 'LOCK' and type = 'TX' and xidsqn > 0").select(
        *key, F.col("id1").alias("undo_slot"), F.col("xidsqn").alias("transaction_no"))
    opened = held.join(live, key, "left")
    transaction = ["instance_number", "undo_slot", "transaction_no"]
    intervals = undo_intervals.select("instance_number", "begin_time", "end_time", "undoblks")
    written = shared_time(opened.select(*transaction, "begin_time", "end_time"), intervals, ["instance_number"]).groupBy(
        *transaction).agg(F.sum(F.col("undoblks") * F.col("share")).alias("instance_blocks"))
    return opened.join(totals, key, "left").join(written, transaction, "left").select(
        *key, "serial_no", "username", "undo_slot", "transaction_no", F.col("begin_time").alias("opened_est"),
        "logical_reads_est", "physical_reads_est",
        F.least(F.col("undo_bytes") / F.lit(float(block_size)), "instance_blocks").alias("undo_blocks_est"), "recursive_est",
    ).orderBy("instance_number", "sid", "transaction_no")


def session_temp(sort_usage: DataFrame, sessions: DataFrame, parameters: DataFrame) -> DataFrame:
    """Each temp segment with its session key, users, tablespace, contents, extents and MiB.

    MiB is blocks times the configured block size; the setting is a
    one-row scalar subquery, not a cross join.
    """
    block_size = (parameters.where(F.col("name") == "db_block_size")
                  .select(F.max(F.col("value").try_cast("long"))).scalar())
    s = sessions.select("saddr", "sid", "serial_no", "username", "osuser", "program")
    u = sort_usage.join(s, sort_usage["session_addr"] == s["saddr"], "inner")
    return u.select(
        kill_key().alias("sid_serial"), "username", "osuser", "program", F.col("user").alias("segment_user"),
        "tablespace", "contents", "extents", (F.col("blocks") * block_size / F.lit(MIB)).alias("mib"),
    ).orderBy(F.col("mib").desc_nulls_last(), "sid_serial")


def statement_origins(cursors: DataFrame, session_samples: DataFrame, as_of=None, months: int = 2,
                      schemas: Sequence[str] | None = None,
                      exclude_machine: str | None = None) -> DataFrame:
    """Distinct load time, client machine and text of recently loaded statements, by schema.

    Statements first loaded after the start of the month ``months`` before
    ``as_of`` (default the latest sample) are matched to the machines that
    ran them; samples are reduced to distinct (statement, machine) pairs
    before the join, and statements never sampled from a machine drop out.
    Load times are text of the form 'yyyy-mm-dd/hh24:mi:ss'.
    """
    anchor = ts_lit(as_of) if as_of is not None else session_samples.select(F.max("sample_time")).scalar()
    since = F.add_months(F.trunc(anchor.cast("date"), "month"), -months).cast("timestamp_ntz")
    loaded = F.to_timestamp_ntz(F.regexp_replace(F.col("first_load_time"), "/", " "))
    c = cursors.withColumn("loaded_at", loaded).where(F.col("loaded_at") >= since)
    if schemas is not None:
        c = c.where(F.col("parsing_schema_name").isin(list(schemas)))
    machines = session_samples.where(F.col("machine").isNotNull()).select("sql_id", "machine").distinct()
    if exclude_machine is not None:
        machines = machines.where(F.col("machine") != exclude_machine)
    out = c.join(machines, "sql_id", "inner").select(
        "parsing_schema_name", "sql_id", "loaded_at", "machine", trim_blanks("sql_text").alias("sql_text"))
    return out.distinct().orderBy(F.col("loaded_at").desc(), "sql_id", "machine")


def long_operations(long_ops: DataFrame, sql_id: str | None = None) -> DataFrame:
    """Long-running operations of a statement with progress percent, newest first."""
    df = long_ops if sql_id is None else long_ops.where(F.col("sql_id") == sql_id)
    return df.withColumn(
        "pct_done", F.try_divide(F.col("sofar") * F.lit(100.0), F.col("totalwork"))
    ).orderBy(F.col("start_time").desc_nulls_last())
