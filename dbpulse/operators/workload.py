"""Statement and workload reports over statistics history and activity samples.

Each report takes the telemetry DataFrames it reads plus plain parameters
and returns a lazy DataFrame.  Facts are always aggregated before statement
text is joined, and text is never broadcast by hand: it is wide and grows
with the number of statements.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.functions.expressions import (
    elapsed_seconds, in_period, round_ratio, scaled_ratio, ts_lit,
)
from dbpulse.operators.common import (
    GIB, MIB, STATS_KEY, calendar_stats, distinct_samples, latest_time, previous_values, statement_text,
    total_over, top_with_text, with_text,
)

Period = Sequence | None


def _executions_or_one(col) -> F.Column:
    """Execution count used as a divisor: 0 or NULL counts as 1."""
    return F.coalesce(F.nullif(col, F.lit(0)), F.lit(1))


def top_sql(sqlstat_deltas: DataFrame, snap_calendar: DataFrame, sql_texts: DataFrame,
            period: Period = None, hours: tuple[int, int] = (10, 12), n: int = 15) -> DataFrame:
    """Top ``n`` statements by total elapsed time in a daily hour band.

    Statistics rows are stamped with their snapshot's interval start, kept
    when that start lies in ``period`` (inclusive) and its hour lies in
    ``hours`` (inclusive), and summed per statement.  Ranking is by total
    elapsed time descending with NULL last and ties by statement id; the
    cut is a distributed top-k, and text is looked up only for the ``n``
    survivors.
    """
    hour = F.hour("begin_interval_time")
    stats = calendar_stats(
        sqlstat_deltas, snap_calendar,
        ["elapsed_time_delta", "executions_delta", "cpu_time_delta", "iowait_delta"],
        period=period, where=hour.between(hours[0], hours[1]))
    per_sql = stats.groupBy("sql_id").agg(
        F.sum("elapsed_time_delta").alias("e"),
        F.sum("executions_delta").alias("executions"),
        F.sum("cpu_time_delta").alias("cpu_us"),
        F.sum("iowait_delta").alias("iowait_us"))
    order = [F.col("e").desc_nulls_last(), F.col("sql_id").asc()]
    top = per_sql.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    out = top_with_text(ranked, sql_texts, 1000).select(
        "rank", "sql_id",
        round_ratio("e", F.lit(1_000_000), 0).alias("elapsed_s"),
        round_ratio("e", F.lit(1_000_000) * _executions_or_one(F.col("executions")), 2)
        .alias("s_per_exec"),
        F.col("executions").cast("long").alias("executions"),
        F.col("cpu_us").cast("long").alias("cpu_us"),
        F.col("iowait_us").cast("long").alias("iowait_us"),
        "sql_text")
    return out.orderBy("rank")


def plan_history(sqlstat_deltas: DataFrame, snap_calendar: DataFrame,
                 sql_id: str | None = None) -> DataFrame:
    """Per statement and plan: snapshot range, executions and mean per-execution figures.

    Each statistics row is first turned into per-execution values (the
    execution count with 0 or NULL as 1), rounded: reads, gets, GiB and rows
    to whole numbers, seconds to 2 places; rows only where the fetch total
    is exactly 1.  The plan's means are unweighted means of those rounded
    values, rounded to 2 places.  Comparing plans of one statement shows
    when and how its plan changed.
    """
    stats = sqlstat_deltas
    if sql_id is not None:
        stats = stats.where(F.col("sql_id") == sql_id)
    rows = calendar_stats(
        stats, snap_calendar,
        ["executions_delta", "disk_reads_delta", "buffer_gets_delta",
         "physical_read_bytes_delta", "rows_processed_delta", "end_of_fetch_count_total",
         "elapsed_time_delta"])
    x = _executions_or_one(F.col("executions_delta"))
    per_row = rows.select(
        "sql_id", "plan_hash_value", "begin_interval_time", x.alias("x"),
        scaled_ratio("disk_reads_delta", x).alias("reads"),
        scaled_ratio("buffer_gets_delta", x).alias("gets"),
        scaled_ratio("physical_read_bytes_delta", x * F.lit(1024 ** 3)).alias("gib"),
        F.when(F.col("end_of_fetch_count_total") == 1,
               scaled_ratio("rows_processed_delta", x)).alias("rws"),
        scaled_ratio("elapsed_time_delta", x * F.lit(1_000_000), 2).alias("secs_h"))
    agg = per_row.groupBy("sql_id", "plan_hash_value").agg(
        F.min("begin_interval_time").alias("first_begin"),
        F.max("begin_interval_time").alias("last_begin"),
        F.sum("x").cast("long").alias("executions"),
        *[x_ for c in ("reads", "gets", "gib", "rws", "secs_h")
          for x_ in (F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}"))],
        F.max("secs_h").alias("max_secs_h"))

    def mean_of_whole(c: str):
        return round_ratio(F.col(f"s_{c}"), F.col(f"n_{c}"), 2)

    return agg.select(
        "sql_id", "plan_hash_value", "first_begin", "last_begin", "executions",
        mean_of_whole("reads").alias("mean_reads"),
        mean_of_whole("gets").alias("mean_gets"),
        mean_of_whole("gib").alias("mean_gib"),
        mean_of_whole("rws").alias("mean_rows"),
        round_ratio(F.col("s_secs_h"), F.col("n_secs_h") * F.lit(100), 2).alias("mean_secs"),
        (F.col("max_secs_h").cast("double") / F.lit(100.0)).alias("max_secs"),
    ).orderBy(F.col("last_begin").desc(), "sql_id", "plan_hash_value")


def _execution_groups(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Roll samples up to one row per execution-like group (shared by several reports)."""
    return samples.groupBy(*keys).agg(
        F.count_distinct("sql_exec_id").alias("execs"),
        F.sum("delta_read_io_bytes").alias("read_bytes"),
        F.sum("delta_read_io_requests").alias("read_requests"),
        F.max("sample_time").alias("last_sample"),
        F.count(F.lit(1)).alias("smpl"))


def long_running_sql(session_samples: DataFrame, sql_texts: DataFrame, period: Period = None,
                     module: str | None = None) -> DataFrame:
    """Statements ranked by sampled activity, rolled up from execution groups.

    Samples with a statement form groups per statement, plan, module and
    execution start.  Per statement the dominant module is that of the group
    with most distinct executions (ties to the largest module), and seconds
    are true elapsed seconds from the start to the group's last sample.
    """
    cond = F.col("sql_id").isNotNull() & in_period("sample_time", period)
    if module is not None:
        cond = cond & (F.col("module") == module)
    s = distinct_samples(session_samples, [
        "sql_id", "sql_plan_hash_value", "module", "sql_exec_start", "sql_exec_id",
        "delta_read_io_bytes", "delta_read_io_requests", "sample_time"], cond)
    groups = _execution_groups(s, ["sql_id", "sql_plan_hash_value", "module", "sql_exec_start"])
    groups = groups.withColumn("secs", elapsed_seconds("sql_exec_start", "last_sample"))
    per_sql = groups.groupBy("sql_id").agg(
        F.max(F.struct("execs", "module")).getField("module").alias("module"),
        F.min("sql_exec_start").alias("first_start"),
        F.max("sql_exec_start").alias("last_start"),
        F.max("sql_plan_hash_value").alias("max_plan"),
        F.sum("execs").cast("long").alias("executions"),
        (F.sum("read_bytes") / F.lit(GIB)).alias("gib"),
        round_ratio(F.sum("secs"), F.count("secs"), 2).alias("mean_secs"),
        F.sum("secs").cast("long").alias("total_secs"),
        F.sum("smpl").cast("long").alias("samples"))
    out = with_text(per_sql, sql_texts, 400)
    return out.select(
        "sql_id", "module", "first_start", "last_start", "max_plan", "executions", "gib",
        "mean_secs", "total_secs", "samples", "sql_text",
    ).orderBy(F.col("samples").desc_nulls_last(), "sql_id")


def executions(session_samples: DataFrame, sql_ids: Sequence[str] | None = None,
               module: str | None = None, since=None) -> DataFrame:
    """Per statement, plan, execution start, module and client: time, executions and I/O."""
    cond = F.col("sql_id").isNotNull()
    if sql_ids is not None:
        cond = cond & F.col("sql_id").isin(list(sql_ids))
    if module is not None:
        cond = cond & (F.col("module") == module)
    if since is not None:
        cond = cond & (F.col("sample_time") >= ts_lit(since))
    s = distinct_samples(session_samples, [
        "sql_id", "sql_plan_hash_value", "sql_exec_start", "module", "client_id",
        "sql_exec_id", "delta_read_io_bytes", "delta_read_io_requests", "sample_time"], cond)
    keys = ["sql_id", "sql_plan_hash_value", "sql_exec_start", "module", "client_id"]
    g = _execution_groups(s, keys)
    return g.select(
        *keys,
        elapsed_seconds("sql_exec_start", "last_sample").alias("secs"),
        F.col("execs").alias("exec_ids"),
        F.col("smpl").alias("samples"),
        (F.col("read_bytes") / F.lit(GIB)).alias("gib"),
        (F.col("read_requests") / F.lit(1000.0)).alias("k_requests"),
    ).orderBy(F.col("sql_exec_start").desc_nulls_last(), *keys[:2])


def _matching_statements(sql_texts: DataFrame, text_pattern: str) -> DataFrame:
    return sql_texts.where(F.upper("sql_text").like(text_pattern)).select("sql_id").distinct()


def table_workload(session_samples: DataFrame, sql_texts: DataFrame,
                   text_pattern: str = "%ORD_HDR%", period: Period = None) -> DataFrame:
    """Workload of statements whose upper-cased text matches a LIKE pattern (a table name).

    Inner groups are per snapshot, module, statement, plan and execution
    start, so an execution that spans two snapshots counts twice; this is
    what the per-statement means are taken over.  Executions are distinct
    start times, a NULL start counting as one value.
    """
    ids = _matching_statements(sql_texts, text_pattern)
    s = distinct_samples(session_samples, [
        "snap_id", "module", "sql_id", "sql_plan_hash_value", "sql_exec_start",
        "delta_read_io_bytes", "sample_time"],
        F.col("sql_id").isNotNull() & in_period("sample_time", period))
    inner = s.groupBy("snap_id", "module", "sql_id", "sql_plan_hash_value", "sql_exec_start").agg(
        F.max("sample_time").alias("last_sample"),
        F.sum("delta_read_io_bytes").alias("read_bytes")).join(ids, "sql_id", "left_semi")
    inner = inner.withColumn("secs", elapsed_seconds("sql_exec_start", "last_sample"))
    per_plan = inner.groupBy("sql_id", "sql_plan_hash_value").agg(
        F.avg("secs").alias("mean_secs"),
        F.sum("secs").cast("long").alias("total_secs"),
        F.max("sql_exec_start").alias("last_start"),
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct(F.struct("sql_exec_start")).alias("executions"),
        (F.sum("read_bytes") / F.lit(GIB)).alias("gib"))
    out = with_text(per_plan, sql_texts, 4000, trim_first=True)
    return out.select(
        "sql_id", "sql_plan_hash_value", "mean_secs", "total_secs", "last_start", "groups",
        "executions", "gib", "sql_text",
    ).orderBy(F.col("total_secs").desc_nulls_last(), "sql_id", "sql_plan_hash_value")


def index_workload(session_samples: DataFrame, plan_lines: DataFrame, sql_texts: DataFrame,
                   index_name: str = "ORD_HDR~0", text_pattern: str = "%ORD_HDR%",
                   period: Period = None) -> DataFrame:
    """Samples per statement and plan whose archived plan uses an index.

    A pair qualifies when one of its archived plan lines names the index and
    its text matches the pattern; all of the plan's samples count, not only
    those on the index line.
    """
    pairs = (plan_lines
             .where((F.col("plan_source") == "history") & (F.col("object_name") == index_name))
             .select("sql_id", F.col("plan_hash_value").alias("sql_plan_hash_value"))
             .distinct()
             .join(_matching_statements(sql_texts, text_pattern), "sql_id", "left_semi"))
    s = distinct_samples(session_samples, ["sql_id", "sql_plan_hash_value"],
                         F.col("sql_id").isNotNull() & in_period("sample_time", period))
    counted = (s.groupBy("sql_id", "sql_plan_hash_value").agg(F.count(F.lit(1)).alias("samples"))
               .join(pairs, ["sql_id", "sql_plan_hash_value"], "left_semi"))
    out = with_text(counted, sql_texts, 4000, trim_first=True)
    return out.select("sql_id", "sql_plan_hash_value", "samples", "sql_text").orderBy(
        F.col("samples").desc(), "sql_id", "sql_plan_hash_value")


def top_objects(session_samples: DataFrame, db_objects: DataFrame, as_of=None, days: float = 1,
                sql_id: str | None = None) -> DataFrame:
    """Samples per statement and touched object name over the last ``days`` before ``as_of``.

    Samples are first counted per statement and object number, so the
    catalog lookup joins an aggregate rather than raw samples; objects of
    different owners with one name merge, unknown objects form one NULL group.
    """
    anchor = ts_lit(as_of) if as_of is not None else latest_time(session_samples, "sample_time")
    since = anchor - F.make_dt_interval(secs=F.lit(float(days) * 86400.0))
    cond = (F.col("sample_time") > since)
    cond = cond & (F.col("sql_id") == sql_id if sql_id is not None else F.col("sql_id").isNotNull())
    s = distinct_samples(session_samples, ["sql_id", "current_obj_no"], cond)
    per_obj = s.groupBy("sql_id", "current_obj_no").agg(F.count(F.lit(1)).alias("n"))
    names = db_objects.select(F.col("object_id").alias("current_obj_no"), "object_name")
    joined = per_obj.join(names, "current_obj_no", "left")
    return joined.groupBy("sql_id", "object_name").agg(F.sum("n").cast("long").alias("samples"))


def object_read_share(session_samples: DataFrame, plan_lines: DataFrame, sql_texts: DataFrame,
                      object_no: int = 20001, period: Period = None) -> DataFrame:
    """Bytes read per statement on archived plan lines that touch one object, with its share."""
    lines = (plan_lines
             .where((F.col("plan_source") == "history") & (F.col("object_no") == object_no))
             .select("sql_id", F.col("plan_hash_value").alias("sql_plan_hash_value"),
                     F.col("id").alias("sql_plan_line_id"))
             .distinct())
    s = distinct_samples(session_samples,
                         ["sql_id", "sql_plan_hash_value", "sql_plan_line_id", "delta_read_io_bytes"],
                         F.col("sql_id").isNotNull() & in_period("sample_time", period))
    line = ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"]
    per_line = s.groupBy(*line).agg(F.sum("delta_read_io_bytes").alias("read_bytes")).join(lines, line, "left_semi")
    per_sql = per_line.groupBy("sql_id").agg(F.sum("read_bytes").cast("long").alias("read_bytes"))
    total = per_sql.select(F.sum("read_bytes")).scalar()
    out = with_text(per_sql.withColumn("pct", round_ratio(F.col("read_bytes") * F.lit(100), total, 2)),
                    sql_texts, 2000)
    return out.select("sql_id", "read_bytes", "pct", "sql_text").orderBy(
        F.col("read_bytes").desc_nulls_last(), "sql_id")


def current_activity(session_samples: DataFrame, sql_texts: DataFrame, as_of=None,
                     divisor: float = 5) -> DataFrame:
    """Activity since the start of the current hour per statement and plan.

    ``load`` is samples divided by ``divisor`` (samples per tick interval).
    Text is reduced to one per statement before the join, so rows never repeat.
    """
    anchor = ts_lit(as_of) if as_of is not None else latest_time(session_samples, "sample_time")
    hour_start = F.date_trunc("hour", anchor).cast("timestamp_ntz")
    s = distinct_samples(session_samples, [
        "sql_id", "sql_plan_hash_value", "client_id", "program", "module", "sql_exec_start",
        "sample_time"], F.col("sample_time") > hour_start)
    g = s.groupBy("sql_id", "sql_plan_hash_value").agg(
        F.max("client_id").alias("client_id"),
        F.max("program").alias("program"),
        F.max("module").alias("module"),
        F.min("sql_exec_start").alias("first_exec_start"),
        F.max("sample_time").alias("last_sample_time"),
        (F.count(F.lit(1)) / F.lit(float(divisor))).alias("load"))
    out = g.join(statement_text(sql_texts), "sql_id", "left")
    return out.select(
        "sql_id", "sql_plan_hash_value", "client_id", "program", "module", "first_exec_start",
        "last_sample_time", "load", "sql_text",
    ).orderBy(F.col("load").desc(), "sql_id", "sql_plan_hash_value")


def client_activity(session_samples: DataFrame, as_of=None, days: float = 10,
                    sql_id: str | None = None) -> DataFrame:
    """Samples per statement, module, client and 'dd HH' label over the last ``days``.

    The label has no month, so the same day and hour of different months merge.
    """
    anchor = ts_lit(as_of) if as_of is not None else latest_time(session_samples, "sample_time")
    since = anchor - F.make_dt_interval(secs=F.lit(float(days) * 86400.0))
    cond = (F.col("sample_time") > since) & F.col("module").isNotNull()
    cond = cond & (F.col("sql_id") == sql_id if sql_id is not None else F.col("sql_id").isNotNull())
    s = distinct_samples(session_samples, ["sql_id", "module", "client_id", "sample_time"], cond)
    return (s.groupBy("sql_id", "module", "client_id",
                      F.date_format("sample_time", "dd HH").alias("label"))
            .agg(F.count(F.lit(1)).alias("samples"))
            .orderBy(F.col("samples").desc(), "sql_id", "module", "client_id", "label"))


def plan_line_timeline(session_samples: DataFrame, period: Period = None) -> DataFrame:
    """Per statement, plan and line: mean seconds from execution start to the line's first sample.

    Only samples on the same calendar day as their execution start count,
    and a NULL line is line 0.  ``max_mean_full_s`` is, over the plan's
    lines, the largest per-line mean of whole-execution seconds.  This is an
    estimate from samples only: short line visits can be missed.
    """
    cond = (F.col("sql_id").isNotNull() & in_period("sample_time", period)
            & (F.to_date("sample_time") == F.to_date("sql_exec_start")))
    s = distinct_samples(session_samples, [
        "sql_id", "sql_plan_hash_value", "sql_plan_line_id", "sql_exec_start", "sql_exec_id",
        "sample_time"], cond)
    s = s.withColumn("line", F.coalesce(F.col("sql_plan_line_id"), F.lit(0)).cast("long"))
    per_line = s.groupBy("sql_id", "sql_plan_hash_value", "line", "sql_exec_start", "sql_exec_id").agg(
        F.min("sample_time").alias("first_t"), F.max("sample_time").alias("last_t"))
    execution = Window.partitionBy("sql_id", "sql_plan_hash_value", "sql_exec_start", "sql_exec_id")
    per_line = per_line.select(
        "sql_id", "sql_plan_hash_value", "line",
        elapsed_seconds("sql_exec_start", "first_t").alias("st"),
        elapsed_seconds("sql_exec_start", F.max("last_t").over(execution)).alias("fl"))
    per_plan_line = per_line.groupBy("sql_id", "sql_plan_hash_value", "line").agg(
        F.avg("st").alias("mean_start_s"), F.avg("fl").alias("mean_full_s"))
    plan = Window.partitionBy("sql_id", "sql_plan_hash_value")
    return per_plan_line.select(
        "sql_id", "sql_plan_hash_value", "line", "mean_start_s",
        F.max("mean_full_s").over(plan).alias("max_mean_full_s"),
    ).orderBy("sql_id", "sql_plan_hash_value", "line")


def memory_growth(session_samples: DataFrame, sql_id: str | None = None) -> DataFrame:
    """Summed positive growth of process memory and temp space per statement and execution start.

    Growth is taken sample to sample within each session (instance, session
    and serial), ordered by sample time and tick, across executions; a
    session's first sample grows by 0 and a NULL on either side gives NULL.
    The previous sample is found per (session, hour) in parallel, with the
    hour boundaries stitched from a per-hour summary, so a session that owns
    a large share of the samples is still spread over many tasks.
    """
    cond = (F.col("is_sqlid_current") == "Y") & F.col("sql_id").isNotNull()
    if sql_id is not None:
        cond = cond & (F.col("sql_id") == sql_id)
    session = ["instance_number", "session_id", "session_serial_no"]
    s = distinct_samples(session_samples, ["sample_time", "sql_id", "sql_exec_start", "pga_allocated",
                                           "temp_space_allocated"], cond)
    values = ["pga_allocated", "temp_space_allocated"]
    p = previous_values(s, session, ["sample_time", "sample_id"], values,
                        F.date_trunc("hour", "sample_time"))

    def growth(c: str):
        delta = F.when(F.col("has_prev"), F.col(c) - F.col(f"prev_{c}")).otherwise(F.col(c) - F.col(c))
        return F.when(delta.isNotNull(), F.greatest(delta, F.lit(0)))

    g = p.select("sql_id", "sql_exec_start", "sample_time",
                 growth("pga_allocated").alias("g_pga"),
                 growth("temp_space_allocated").alias("g_temp"))
    return g.groupBy("sql_id", "sql_exec_start").agg(
        (F.sum("g_pga") / F.lit(MIB)).alias("pga_growth_mib"),
        (F.sum("g_temp") / F.lit(MIB)).alias("temp_growth_mib"),
        F.max("sample_time").alias("last_sample_time"),
    ).orderBy(F.col("last_sample_time").desc(), "sql_id", "sql_exec_start")


def execution_profile(session_samples: DataFrame, sql_id: str | None = None,
                      session_id: int | None = None) -> DataFrame:
    """Per execution, plan line and wait event: samples, bytes read and share of the execution.

    An execution is statement, start and execution id (a NULL id is one
    value); a NULL event is time on CPU.
    """
    cond = F.col("sql_id").isNotNull() & F.col("sql_exec_start").isNotNull()
    if sql_id is not None:
        cond = cond & (F.col("sql_id") == sql_id)
    if session_id is not None:
        cond = cond & (F.col("session_id") == session_id)
    s = distinct_samples(session_samples, [
        "sql_id", "sql_exec_start", "sql_exec_id", "sql_plan_hash_value", "sql_plan_line_id",
        "event", "delta_read_io_bytes"], cond)
    keys = ["sql_id", "sql_exec_start", "sql_exec_id", "sql_plan_hash_value", "sql_plan_line_id"]
    g = s.groupBy(*keys, F.coalesce(F.col("event"), F.lit("ON CPU")).alias("event")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("delta_read_io_bytes").cast("long").alias("read_bytes"))
    execution = Window.partitionBy("sql_id", "sql_exec_start", "sql_exec_id")
    return g.withColumn(
        "pct", F.col("samples") * F.lit(100.0) / F.sum("samples").over(execution)
    ).orderBy(*keys, F.col("samples").desc(), "event")


def plan_regressions(sqlstat_deltas: DataFrame, snap_calendar: DataFrame, factor: float = 2,
                     period: Period = None) -> DataFrame:
    """Statements whose newest plan is at least ``factor`` times slower per execution.

    Plans of a statement are ordered by their first snapshot start (ties by
    plan hash); the newest is compared with the one it replaced.
    """
    rows = calendar_stats(sqlstat_deltas, snap_calendar,
                          ["elapsed_time_delta", "executions_delta"], period=period)
    per_plan = rows.groupBy("sql_id", "plan_hash_value").agg(
        F.min("begin_interval_time").alias("first_begin"),
        F.sum("elapsed_time_delta").alias("e"),
        _executions_or_one(F.sum("executions_delta")).alias("x"))
    per_plan = per_plan.withColumn("spe", F.col("e") / F.lit(1e6) / F.col("x"))
    w = Window.partitionBy("sql_id").orderBy(F.col("first_begin").desc(),
                                             F.col("plan_hash_value").desc())
    ranked = per_plan.select(
        "sql_id", "plan_hash_value", "spe",
        F.row_number().over(w).alias("rn"),
        F.lead("plan_hash_value").over(w).alias("previous_plan"),
        F.lead("spe").over(w).alias("previous_spe"))
    latest = ranked.where((F.col("rn") == 1) & F.col("previous_plan").isNotNull())
    hit = latest.where(F.col("spe").isNotNull() & F.col("previous_spe").isNotNull()
                       & (F.col("spe") > 0) & (F.col("spe") >= F.lit(float(factor)) * F.col("previous_spe")))
    return hit.select(
        "sql_id", "previous_plan", F.col("plan_hash_value").alias("latest_plan"),
        F.col("previous_spe").alias("previous_s_per_exec"),
        F.col("spe").alias("latest_s_per_exec"),
        F.try_divide(F.col("spe"), F.col("previous_spe")).alias("ratio"),
    ).orderBy(F.col("ratio").desc_nulls_first(), "sql_id")


def approx_statement_activity(session_samples: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per statement: exact sample count and sketch estimates of distinct sessions and executions.

    Each session or execution key is hashed to 64 bits (``xxhash64``; a NULL
    start hashes as a value of its own) and counted with a mergeable HLL
    sketch of ``2^lg_config_k`` buckets (relative standard error about
    ``1.04 / sqrt(2^lg_config_k)``, 0.8% at the default 14).  The sketch
    keeps exact lists while a group is small and grows to its full size only
    for large groups, so the many small statements stay cheap, and it merges
    map-side, so a statement that owns a large share of the samples does not
    concentrate distinct values in one task.
    """
    s = distinct_samples(session_samples, ["sql_id", "sql_exec_id", "sql_exec_start"],
                         F.col("sql_id").isNotNull())
    session = F.xxhash64("instance_number", "session_id", "session_serial_no")
    execution = F.when(F.col("sql_exec_id").isNotNull(), F.xxhash64(
        "instance_number", "session_id", "session_serial_no", "sql_exec_id", "sql_exec_start"))
    return s.groupBy("sql_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.hll_sketch_estimate(F.hll_sketch_agg(session, lg_config_k)).alias("approx_sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg(execution, lg_config_k)).alias("approx_executions"),
    ).orderBy(F.col("samples").desc(), "sql_id")


DEFAULT_COLUMN_GROUPS = (
    ("sql_id",), ("session_id",), ("module",), ("sql_id", "sql_plan_hash_value"),
    ("instance_number", "session_id", "session_serial_no"),
)


def column_values(df: DataFrame, column_groups: Sequence[Sequence[str]] = DEFAULT_COLUMN_GROUPS) -> DataFrame:
    """The distinct values of columns and composite keys, in a form that can be stored and merged.

    Whole-number columns are kept as bitmaps of 32,768 values each, which
    suits ids that a counter hands out; all others as one row per value.
    A combination counts only where every column of the group is non-NULL.
    Each group reads its own columns and is reduced before the shuffle.
    """
    parts = []
    for group in column_groups:
        rows = df.select(*group).dropna(how="any")
        whole = len(group) == 1 and isinstance(df.schema[group[0]].dataType, (T.LongType, T.IntegerType, T.ShortType))
        if whole:
            number = F.col(group[0]).cast("long")
            values = rows.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bitmap"))
            values = values.withColumn("value", F.lit(None).cast("array<string>"))
        else:
            values = rows.select(F.lit(None).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("bitmap"),
                                 F.array(*[F.col(c).cast("string") for c in group]).alias("value")).distinct()
        parts.append(values.select(F.lit(",".join(group)).alias("column_group"), "bucket", "bitmap", "value"))
    return reduce(DataFrame.unionByName, parts)


def merged_values(*tables: DataFrame) -> DataFrame:
    """Several results of ``column_values`` as one, such as those of earlier days and of a new one."""
    return reduce(DataFrame.unionByName, tables).groupBy("column_group", "bucket", "value").agg(
        F.when(F.count("bitmap") > 0, F.bitmap_or_agg("bitmap")).alias("bitmap"))


def distinct_counts(values: DataFrame, column_groups: Sequence[Sequence[str]] = DEFAULT_COLUMN_GROUPS) -> DataFrame:
    """Distinct count and density (1 / count) of each column group, from ``column_values``."""
    counts = values.groupBy("column_group").agg(F.sum(
        F.when(F.col("bitmap").isNotNull(), F.bitmap_count("bitmap")).otherwise(1)).alias("n"))
    names = values.sparkSession.createDataFrame([(",".join(g),) for g in column_groups], "column_group string")
    return names.join(counts, "column_group", "left").select(
        "column_group", F.coalesce("n", F.lit(0)).cast("long").alias("distinct_count"),
        F.when(F.col("n") > 0, F.lit(1.0) / F.col("n")).alias("density"))


def column_stats(df: DataFrame, column_groups: Sequence[Sequence[str]] = DEFAULT_COLUMN_GROUPS) -> DataFrame:
    """Measured distinct count and density (1 / count) of columns and composite keys.

    Values compare exactly.  Repeated rows cannot change a distinct count, so
    no de-duplication pass is needed.  To keep the figures up to date without
    reading old rows again, store ``column_values`` and merge each new day's.
    """
    return distinct_counts(column_values(df, column_groups), column_groups)


def bind_history(bind_captures: DataFrame, sql_id: str | None = None,
                 snap_id: int | None = None) -> DataFrame:
    """Captured bind values as stored, exact repeats once, newest snapshot first."""
    df = bind_captures.select("snap_id", "sql_id", "name", "position", "datatype_string",
                              "was_captured", "last_captured", "value_string")
    if sql_id is not None:
        df = df.where(F.col("sql_id") == sql_id)
    if snap_id is not None:
        df = df.where(F.col("snap_id") == snap_id)
    return df.distinct().orderBy(F.col("snap_id").desc(), "sql_id", "position", "name")


def inline_binds(sql_texts: DataFrame, bind_captures: DataFrame, as_of=None) -> DataFrame:
    """Every statement's text with each placeholder replaced by its newest captured value.

    Per statement and bind name the newest capture wins (latest capture
    time, then latest snapshot, then smallest value with NULL first).  The
    winners are applied one at a time, newest first and ties by name, each
    replacing ``name`` followed by one space with the quoted value and that
    space; NULL inserts two quotes.  The result is for display only: values
    are not escaped.
    """
    caps = bind_captures.select("sql_id", "name", "snap_id", "last_captured", "value_string")
    if as_of is not None:
        caps = caps.where(F.col("last_captured") <= ts_lit(as_of))
    pick = Window.partitionBy("sql_id", "name").orderBy(
        F.col("last_captured").desc_nulls_last(), F.col("snap_id").desc_nulls_last(),
        F.col("value_string").asc_nulls_first())
    winners = caps.withColumn("rn", F.row_number().over(pick)).where(F.col("rn") == 1)
    newest_first = F.coalesce(-F.unix_micros(F.col("last_captured").cast("timestamp")),
                              F.lit(2 ** 62).cast("long"))
    per_sql = winners.groupBy("sql_id").agg(F.sort_array(F.collect_list(F.struct(
        newest_first.alias("k"), F.col("name"), F.col("value_string")))).alias("binds"))
    texts = sql_texts.select("sql_id", "sql_text").join(per_sql, "sql_id", "left")

    def apply(acc, b):
        return F.replace(acc, F.concat(b["name"], F.lit(" ")),
                         F.concat(F.lit("'"), F.coalesce(b["value_string"], F.lit("")), F.lit("' ")))

    inlined = F.when(F.col("binds").isNull(), F.col("sql_text")).otherwise(
        F.aggregate("binds", F.col("sql_text"), apply))
    return texts.select("sql_id", inlined.alias("sql_text"))


def active_session_load(session_samples: DataFrame, period: Period = None,
                        tick_seconds: float = 10) -> DataFrame:
    """Average active sessions per hour, instance and wait class (CPU counts as 'ON CPU').

    Each distinct sample stands for ``tick_seconds`` of database time, so
    the hour's load is samples * tick_seconds / 3600.  This is the load
    profile an operator reads first: when the database was busy and on
    what.
    """
    s = distinct_samples(session_samples, ["sample_time", "session_state", "wait_class"],
                         in_period("sample_time", period))
    klass = F.when(F.col("session_state") == "ON CPU", F.lit("ON CPU")).otherwise(
        F.coalesce(F.col("wait_class"), F.lit("Unknown")))
    g = s.groupBy(F.date_trunc("hour", "sample_time").cast("timestamp_ntz").alias("hour"),
                  "instance_number", klass.alias("wait_class")).agg(F.count(F.lit(1)).alias("samples"))
    return g.withColumn("avg_active_sessions",
                        F.col("samples") * F.lit(float(tick_seconds)) / F.lit(3600.0)
                        ).orderBy("hour", "instance_number", F.col("samples").desc(), "wait_class")


def top_events(session_samples: DataFrame, period: Period = None, tick_seconds: float = 10) -> DataFrame:
    """Wait events ranked by sampled activity, each with the statement that spent most on it.

    CPU counts as the event 'ON CPU' of class 'ON CPU'; a wait without an
    event name is 'Unknown'.  Per event: samples, database seconds (samples
    times ``tick_seconds``), percent of all sampled activity (2 places) and
    the statement with the most samples on it (ties to the smallest id;
    samples without a statement are counted but never the top statement).
    Counts are taken per (event, statement) with map-side partial
    aggregation first, so a statement holding a large share of the samples
    is reduced before any shuffle; the total is a window over the per-event
    result, which is bounded by the number of events.
    """
    s = distinct_samples(session_samples, ["sample_time", "session_state", "event", "wait_class", "sql_id"],
                         in_period("sample_time", period))
    on_cpu = F.col("session_state") == "ON CPU"
    event = F.when(on_cpu, F.lit("ON CPU")).otherwise(F.coalesce(F.col("event"), F.lit("Unknown")))
    klass = F.when(on_cpu, F.lit("ON CPU")).otherwise(F.coalesce(F.col("wait_class"), F.lit("Unknown")))
    per_sql = s.groupBy(event.alias("event"), klass.alias("wait_class"), "sql_id").agg(
        F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("sql_id").isNotNull(), F.struct((-F.col("n")).alias("neg"), "sql_id")))
    per_event = per_sql.groupBy("event", "wait_class").agg(
        F.sum("n").alias("samples"), top.alias("top"))
    return per_event.select(
        "event", "wait_class", "samples",
        (F.col("samples") * F.lit(float(tick_seconds))).alias("db_seconds"),
        round_ratio(F.col("samples") * F.lit(100), total_over(F.sum("samples")), 2).alias("pct_activity"),
        F.col("top.sql_id").alias("top_sql_id"), (-F.col("top.neg")).alias("top_sql_samples"),
    ).orderBy(F.col("samples").desc(), "event", "wait_class")


def top_sessions(session_samples: DataFrame, period: Period = None, tick_seconds: float = 10) -> DataFrame:
    """Sessions ranked by sampled activity, each with its main wait event and statements run.

    A session is (instance, session id, serial).  Per session: samples,
    database seconds, percent of all sampled activity (2 places), user,
    the largest program and module seen, the number of distinct statements
    sampled, and the event with the most samples ('ON CPU' for CPU,
    'Unknown' for a wait without a name; ties to the smallest name).
    Samples are counted per (session, event, statement) with map-side
    partial aggregation first; a session holds at most one sample per tick,
    so no group grows with the data beyond its time span.  Sessions come and
    go with every logon, so the result can be large: the percent's total is
    a scalar count over the de-duplicated samples, not a window that would
    gather every session in one task.
    """
    s = distinct_samples(session_samples, ["sample_time", "session_state", "event", "sql_id", "user_id",
                                           "program", "module"], in_period("sample_time", period))
    event = F.when(F.col("session_state") == "ON CPU", F.lit("ON CPU")).otherwise(
        F.coalesce(F.col("event"), F.lit("Unknown")))
    session = ["instance_number", "session_id", "session_serial_no"]
    per_event = s.groupBy(*session, event.alias("event"), "sql_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("user_id").alias("user_id"),
        F.max("program").alias("program"), F.max("module").alias("module"))
    per_session_event = per_event.groupBy(*session, "event").agg(
        F.sum("n").alias("n"), F.max("user_id").alias("user_id"), F.max("program").alias("program"),
        F.max("module").alias("module"))
    statements = per_event.where(F.col("sql_id").isNotNull()).groupBy(*session).agg(
        F.count_distinct("sql_id").alias("statements"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), "event"))
    per_session = per_session_event.groupBy(*session).agg(
        F.sum("n").alias("samples"), F.max("user_id").alias("user_id"), F.max("program").alias("program"),
        F.max("module").alias("module"), top.alias("top"))
    out = per_session.join(statements, session, "left").select(
        *session, "user_id", "program", "module", "samples",
        (F.col("samples") * F.lit(float(tick_seconds))).alias("db_seconds"),
        round_ratio(F.col("samples") * F.lit(100), s.select(F.count(F.lit(1))).scalar(), 2).alias("pct_activity"),
        F.coalesce(F.col("statements"), F.lit(0).cast("long")).alias("statements"),
        F.col("top.event").alias("top_event"), (-F.col("top.neg")).alias("top_event_samples"))
    return out.orderBy(F.col("samples").desc(), *session)


def hourly_top_sql(session_samples: DataFrame, period: Period = None, n: int = 5,
                   tick_seconds: float = 10) -> DataFrame:
    """The ``n`` statements with the most samples in each hour, with their share of the hour.

    Per hour and statement: rank (1 = most samples; ties to the smallest
    id), samples, percent of all the hour's samples including those without
    a statement (2 places), and average active sessions (samples times
    ``tick_seconds`` over 3600).  Samples are first counted per (hour,
    statement) with map-side partial aggregation; the ranking window then
    holds one row per statement active in the hour, not the raw samples.
    """
    s = distinct_samples(session_samples, ["sample_time", "sql_id"], in_period("sample_time", period))
    hour = F.date_trunc("hour", "sample_time").cast("timestamp_ntz")
    per_sql = s.groupBy(hour.alias("hour"), "sql_id").agg(F.count(F.lit(1)).alias("samples"))
    by_hour = Window.partitionBy("hour")
    ranked = (per_sql.join(per_sql.groupBy("hour").agg(F.sum("samples").alias("hour_samples")), "hour")
              .where(F.col("sql_id").isNotNull())
              .withColumn("rank", F.row_number().over(by_hour.orderBy(F.col("samples").desc(), "sql_id")))
              .where(F.col("rank") <= n))
    return ranked.select(
        "hour", "rank", "sql_id", "samples",
        round_ratio(F.col("samples") * F.lit(100), F.col("hour_samples"), 2).alias("pct_of_hour"),
        (F.col("samples") * F.lit(float(tick_seconds)) / F.lit(3600.0)).alias("avg_active_sessions"),
    ).orderBy("hour", "rank")


def plan_line_hotspots(session_samples: DataFrame, plan_lines: DataFrame, sql_id: str | None = None,
                       tick_seconds: float = 10) -> DataFrame:
    """Per statement, plan and plan line: sampled time, its share, and what the line does.

    Samples with a statement are counted per (statement, plan, line) with
    map-side partial aggregation; a NULL line is its own group.  The share
    is the line's percent of the statement's samples (2 places), a window
    over the per-line counts of one statement, which are bounded by its
    plans' lines.  Operation, options and object come from the archived
    plan line; lines missing from the archive keep them NULL.
    """
    where = F.col("sql_id").isNotNull()
    if sql_id is not None:
        where = where & (F.col("sql_id") == sql_id)
    s = distinct_samples(session_samples, ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"], where)
    lines = s.groupBy("sql_id", "sql_plan_hash_value", "sql_plan_line_id").agg(
        F.count(F.lit(1)).alias("samples"))
    share = round_ratio(F.col("samples") * F.lit(100), F.sum("samples").over(Window.partitionBy("sql_id")), 2)
    names = (plan_lines.where(F.col("plan_source") == "history")
             .groupBy("sql_id", F.col("plan_hash_value").alias("sql_plan_hash_value"),
                      F.col("id").alias("sql_plan_line_id"))
             .agg(F.max("operation").alias("operation"), F.max("options").alias("options"),
                  F.max("object_name").alias("object_name")))
    return (lines.withColumn("pct_of_statement", share)
            .join(names, ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"], "left")
            .select("sql_id", "sql_plan_hash_value", "sql_plan_line_id", "operation", "options", "object_name",
                    "samples", (F.col("samples") * F.lit(float(tick_seconds))).alias("db_seconds"),
                    "pct_of_statement")
            .orderBy("sql_id", F.col("samples").desc(), "sql_plan_hash_value", "sql_plan_line_id"))


#: Pieces of a statement: quoted name, literal, word or number, white space, any other character.
_PIECES = (r"""(?s)("[^"]*(?:"|\z)|'[^']*(?:''[^']*)*+(?:'|\z)|[\p{L}0-9._$#:]+|[ \t\r\n]+|.)""")


def normalised_statement(text: Column) -> Column:
    """A statement without its literals, letter case and spacing; names in double quotes stay as they are."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(1))
    plain = F.array_join(F.transform(pieces, lambda p: F.when(p.startswith('"'), p)
                                     .when(p.rlike("^['0-9]"), "?").when(p.rlike("^[ \\t\\r\\n]"), " ")
                                     .otherwise(F.translate(p, "abcdefghijklmnopqrstuvwxyz",
                                                            "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))), "")
    return F.btrim(plain, F.lit(" "))


def statement_families(sql_texts: DataFrame, sqlstat_deltas: DataFrame) -> DataFrame:
    """Statements that differ only in literals, case and spacing, with each family's total cost."""
    stats = sqlstat_deltas.select(*STATS_KEY, "executions_delta", "elapsed_time_delta").distinct()
    cost = stats.groupBy("sql_id").agg(F.sum("executions_delta").alias("executions"),
                                       F.sum("elapsed_time_delta").alias("elapsed"))
    members = sql_texts.select("sql_id", normalised_statement(F.col("sql_text")).alias("family")).join(
        cost, "sql_id", "left")
    return members.groupBy("family").agg(
        F.count(F.lit(1)).alias("statements"), F.sum("executions").alias("executions"),
        (F.sum("elapsed") / F.lit(1e6)).alias("elapsed_s"),
        F.min_by("sql_id", F.struct(F.col("elapsed").isNull(), -F.col("elapsed"), "sql_id")).alias("top_sql_id"))
