"""Lock and session reports: blockers, blocking chains, lock history and live sessions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.expressions import in_period, trim_blanks, ts_lit
from dbpulse.operators.common import MIB, distinct_samples, statement_text
from dbpulse.session import ensure_checkpoint_dir

Period = Sequence | None

#: Blockers are looked up by bucket first; at most this many numbers, some 4 MB, are sent to every executor.
_BUCKETS = 65_536


def kill_key(sid: str = "sid", serial: str = "serial_no") -> F.Column:
    """The ``sid,serial`` text an operator passes to a kill command."""
    return F.concat_ws(",", F.col(sid).cast("string"), F.col(serial).cast("string"))


def _bucket(session: str, serial: str) -> F.Column:
    """A number under ``_BUCKETS`` for a session in a tick, the same for its waiters' rows and its own."""
    key = [F.col(c).cast("long") for c in (session, serial, "snap_id", "sample_id")]
    return F.pmod(F.xxhash64(*key), F.lit(_BUCKETS)).alias("bucket")


def top_blockers(session_samples: DataFrame, db_objects: DataFrame, sql_texts: DataFrame,
                 object_name: str = "ORD_HDR", event: str = "enq: TX - row lock contention",
                 period: Period = None) -> DataFrame:
    """Blocking sessions behind lock waits on one object.

    Each waiting sample (the event, on an object of that name) is matched
    to its blocker's sample in the same snapshot and tick, with no instance
    check.  The blocker's sample must lie in the period padded by 20
    minutes before and 15 after, and the waiter's sample must lie between
    its execution start and the blocker's sample; otherwise the blocker
    details are NULL.  Groups with more than one joined row are kept.

    The blocker side is first reduced, where it is read, to samples in a
    bucket that some waiter points at.  The buckets are few however many
    waiters there are, so they can always be broadcast, and the sample table
    isn't shuffled to find the blockers in it.  The outer join then drops
    what only shares a bucket with a blocker.
    """
    ids = db_objects.where(F.col("object_name") == object_name).select(
        F.col("object_id").alias("current_obj_no")).distinct()
    waiters = distinct_samples(
        session_samples,
        ["snap_id", "sample_time", "sql_exec_start", "current_obj_no", "blocking_session",
         "blocking_session_serial_no"],
        (F.col("event") == event) & in_period("sample_time", period),
    ).join(ids, "current_obj_no", "left_semi")
    lo = hi = None
    if period:
        if period[0] is not None:
            lo = ts_lit(period[0]) - F.expr("INTERVAL 20 MINUTES")
        if period[1] is not None:
            hi = ts_lit(period[1]) + F.expr("INTERVAL 15 MINUTES")
    b_cond = F.lit(True)
    if lo is not None:
        b_cond = b_cond & (F.col("sample_time") >= lo)
    if hi is not None:
        b_cond = b_cond & (F.col("sample_time") <= hi)
    wanted = waiters.select(_bucket("blocking_session", "blocking_session_serial_no")).distinct()
    candidates = session_samples.select("*", _bucket("session_id", "session_serial_no")).join(
        F.broadcast(wanted), "bucket", "left_semi")
    blockers = (distinct_samples(candidates, ["snap_id", "sample_time", "client_id", "module", "sql_id"], b_cond)
                .select(F.col("session_id").alias("b_session"),
                        F.col("session_serial_no").alias("b_serial"),
                        F.col("snap_id").alias("b_snap"), F.col("sample_id").alias("b_sample"),
                        F.col("sample_time").alias("b_time"), F.col("client_id").alias("b_client"),
                        F.col("module").alias("b_module"), F.col("sql_id").alias("b_sql")))
    w = waiters.alias("w")
    cond = ((F.col("b_session") == F.col("w.blocking_session"))
            & (F.col("b_serial") == F.col("w.blocking_session_serial_no"))
            & (F.col("b_snap") == F.col("w.snap_id")) & (F.col("b_sample") == F.col("w.sample_id"))
            & F.col("w.sample_time").between(F.col("w.sql_exec_start"), F.col("b_time")))
    joined = w.join(blockers, cond, "left")
    grouped = joined.groupBy(
        F.col("w.blocking_session").alias("blocking_session"),
        F.col("w.blocking_session_serial_no").alias("blocking_session_serial_no"),
        F.col("b_client").alias("client_id"), F.col("b_module").alias("module"),
        F.col("b_sql").alias("sql_id"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(F.col("w.session_id"), F.col("w.session_serial_no"))).alias("sessions"),
        F.count_distinct(F.col("w.sample_id")).alias("samples"),
    ).where(F.col("n") > 1).drop("n")
    out = grouped.join(statement_text(sql_texts, 4000, trim_first=True), "sql_id", "left")
    return out.select(
        "blocking_session", "blocking_session_serial_no", "client_id", "module", "sql_id",
        "sessions", "samples", "sql_text",
    ).orderBy(F.col("samples").desc(), "blocking_session", "blocking_session_serial_no")


_NODE = ["instance_number", "sample_id"]


def blocking_chains(session_samples: DataFrame) -> DataFrame:
    """For every sampled lock wait: the head of its blocking chain, the chain length and loops.

    A waiting row links to the row of its blocker in the same instance and
    tick.  Chains are resolved by pointer doubling: each round composes
    every unresolved pointer with the pointer of the row it reaches, so
    after ``r`` rounds a pointer has advanced ``2^r`` links.  A walk that
    ends does so within as many links as the tick has linked rows, so a
    pointer still unresolved after that many links is in (or runs into) a
    loop.  Each round is one equi-join on (instance, tick, session, serial)
    and its result is checkpointed to the cluster's checkpoint folder, so
    the lineage stays short and a lost executor does not replay earlier
    rounds.  The round count is derived from the largest number of linked
    rows in one tick, a single small aggregate.
    """
    rows = distinct_samples(session_samples, ["sample_time", "blocking_session",
                                              "blocking_session_serial_no"])
    linked = rows.where(F.col("blocking_session").isNotNull()
                        & F.col("blocking_session_serial_no").isNotNull())
    widest = linked.groupBy(*_NODE).count().agg(F.max("count")).first()[0] or 0
    rounds = math.ceil(math.log2(widest)) if widest > 1 else 0
    spark = rows.sparkSession
    if rounds > 0:
        ensure_checkpoint_dir(spark)
    linked_nodes = linked.select(*_NODE, F.col("session_id").alias("t_sid"),
                                 F.col("session_serial_no").alias("t_ser"),
                                 F.lit(False).alias("t_term"))
    pointers = (linked.select(*_NODE, "session_id", "session_serial_no",
                              F.col("blocking_session").alias("t_sid"),
                              F.col("blocking_session_serial_no").alias("t_ser"),
                              F.lit(1).cast("long").alias("dist"))
                .join(linked_nodes, _NODE + ["t_sid", "t_ser"], "left")
                .withColumn("term", F.coalesce(F.col("t_term"), F.lit(True)))
                .drop("t_term"))
    for _ in range(rounds):
        a = pointers.alias("a")
        b = pointers.select(*[F.col(c).alias(f"b_{c}") for c in pointers.columns])
        cond = ((F.col("a.instance_number") == F.col("b_instance_number"))
                & (F.col("a.sample_id") == F.col("b_sample_id"))
                & (F.col("a.t_sid") == F.col("b_session_id"))
                & (F.col("a.t_ser") == F.col("b_session_serial_no"))
                & ~F.col("a.term"))
        step = a.join(b, cond, "left")
        moved = F.col("b_session_id").isNotNull()
        pointers = step.select(
            F.col("a.instance_number").alias("instance_number"),
            F.col("a.sample_id").alias("sample_id"),
            F.col("a.session_id").alias("session_id"),
            F.col("a.session_serial_no").alias("session_serial_no"),
            F.when(moved, F.col("b_t_sid")).otherwise(F.col("a.t_sid")).alias("t_sid"),
            F.when(moved, F.col("b_t_ser")).otherwise(F.col("a.t_ser")).alias("t_ser"),
            F.when(moved, F.col("a.dist") + F.col("b_dist")).otherwise(F.col("a.dist")).alias("dist"),
            F.when(moved, F.col("b_term")).otherwise(F.col("a.term")).alias("term"),
        ).checkpoint()
    times = linked.select(*_NODE, "session_id", "session_serial_no", "sample_time")
    out = pointers.join(times, _NODE + ["session_id", "session_serial_no"], "inner")
    resolved = F.col("term")
    return out.select(
        "instance_number", "sample_id", "session_id", "session_serial_no", "sample_time",
        F.when(resolved, F.col("t_sid")).alias("root_session"),
        F.when(resolved, F.col("t_ser")).alias("root_serial_no"),
        F.when(resolved, F.col("dist")).alias("depth"),
        (~resolved).alias("in_cycle"),
    )


def lock_history(session_samples: DataFrame, sql_texts: DataFrame, period: Period = None,
                 blocked_only: bool = False) -> DataFrame:
    """Distinct sampled moments of sessions running statements that have text.

    With ``blocked_only`` only samples that name a blocker are kept.  The
    distinct step runs on the narrow sample columns; text is joined after
    it (one text per statement, so no row repeats).
    """
    cond = F.col("sql_id").isNotNull() & in_period("sample_time", period)
    if blocked_only:
        cond = cond & F.col("blocking_session").isNotNull()
    keys = ["sample_time", "sql_id", "instance_number", "blocking_session", "user_id", "module"]
    moments = session_samples.where(cond).select(*keys).distinct()
    out = moments.join(statement_text(sql_texts), "sql_id", "inner")
    return out.select(*keys, "sql_text")


def session_overview(live_sessions: DataFrame, sql_texts: DataFrame,
                     ignore_osusers: Sequence[str] = ("svc_monitor",),
                     ignore_program: str = "dbsrv@%(P%)",
                     ignore_texts: Sequence[str] = ("select 1 from dual",),
                     client_program: str = "JDBC Thin Client") -> DataFrame:
    """Current user sessions with their current or previous statement, minus background work.

    The statement is the current one or else the previous one; its text is
    the current statement's text or else the previous one's, independently.
    ``NOT IN`` / ``NOT LIKE`` semantics apply, so a NULL OS user, program or
    text drops the row.  Result-wide counts (rows, distinct statements,
    rows of ``client_program``) are one aggregate over the kept rows, repeated
    on every row.
    """
    texts = statement_text(sql_texts)
    cur = texts.select(F.col("sql_id").alias("cur_id"), F.col("sql_text").alias("cur_text"))
    prev = texts.select(F.col("sql_id").alias("prev_id"), F.col("sql_text").alias("prev_text"))
    s = (live_sessions.where(F.col("sql_id").isNotNull() | F.col("prev_sql_id").isNotNull())
         .join(cur, F.col("sql_id") == F.col("cur_id"), "left")
         .join(prev, F.col("prev_sql_id") == F.col("prev_id"), "left"))
    s = s.select(
        kill_key().alias("kill_key"), "instance_number",
        F.coalesce("sql_exec_start", "prev_exec_start", "logon_time").alias("exec_start"),
        "status", "username", "osuser", "program",
        F.coalesce("sql_id", "prev_sql_id").alias("sql_id"),
        trim_blanks(F.coalesce("cur_text", "prev_text")).alias("txt"))
    kept = s.where(~F.col("osuser").isin(list(ignore_osusers))
                   & ~F.col("program").like(ignore_program)
                   & ~F.col("txt").isin(list(ignore_texts)))
    totals = kept.select(F.struct(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("sql_id").alias("distinct_sql"),
        F.count(F.when(F.col("program") == client_program, 1)).alias("client_rows"))).scalar()
    return kept.select(
        "*", *[totals[c].alias(c) for c in ("total_rows", "distinct_sql", "client_rows")],
    ).orderBy("osuser", F.col("exec_start").desc(), "instance_number", "kill_key")


def session_memory(live_sessions: DataFrame) -> DataFrame:
    """Process memory per session that has a program, in truncated KiB; background labelled."""
    return live_sessions.where(F.col("program").isNotNull()).select(
        "instance_number", "sid", "serial_no",
        F.coalesce(F.col("username"), F.lit("(background)")).alias("username"),
        "module", "program",
        F.call_function("div", F.col("pga_alloc_mem"), F.lit(1024).cast("long")).alias("memory_kb"),
    ).orderBy(F.col("memory_kb").desc(), "instance_number", "sid", "serial_no")


def process_memory(live_sessions: DataFrame) -> DataFrame:
    """Total allocated process memory of the capture, in MiB (one row)."""
    return live_sessions.agg((F.sum("pga_alloc_mem") / F.lit(MIB)).alias("pga_mib"))


def sessions_running(live_sessions: DataFrame, sql_ids: Sequence[str] | None = None) -> DataFrame:
    """Kill keys of sessions currently running the given statements, as data only."""
    cond = F.col("sql_id").isNotNull() if sql_ids is None else F.col("sql_id").isin(list(sql_ids))
    return live_sessions.where(cond).select(
        "instance_number", "sid", "serial_no", "sql_id", "status", kill_key().alias("kill_key"),
    ).orderBy("instance_number", "sid", "serial_no")
