"""Reports that say where to start tuning: missing indexes, slow hours, and all that is known of a statement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.expressions import blank_to_null, hour_floor, in_period
from dbpulse.operators.common import STATS_KEY, calendar_stats, distinct_samples, statement_text


def full_scans(session_samples: DataFrame, plan_lines: DataFrame, db_objects: DataFrame, period=None) -> DataFrame:
    """Tables that sampled statements read in full, with samples, bytes read and the main statement.

    A sample counts when the archived plan line it was on scans a whole
    table; it counts once per table, however many child cursors stored the
    line.  Samples are counted per plan line before they meet the plans, so
    a statement that is sampled very often joins as a few rows.
    """
    scans = plan_lines.where(
        (F.col("plan_source") == "history") & (F.col("operation") == "TABLE ACCESS")
        & F.col("options").isin("FULL", "STORAGE FULL") & F.col("object_no").isNotNull()
    ).select("sql_id", F.col("plan_hash_value").alias("sql_plan_hash_value"), F.col("id").alias("sql_plan_line_id"),
             "object_no").distinct()
    line = ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"]
    samples = distinct_samples(session_samples, [*line, "delta_read_io_bytes"],
                               F.col("sql_plan_line_id").isNotNull() & in_period("sample_time", period))
    per_line = samples.groupBy(*line).agg(F.count(F.lit(1)).alias("n"), F.sum("delta_read_io_bytes").alias("bytes"))
    per_statement = per_line.join(scans, line).groupBy("object_no", "sql_id").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    per_table = per_statement.groupBy("object_no").agg(
        F.sum("n").alias("samples"), F.sum("bytes").alias("read_bytes"), F.count(F.lit(1)).alias("statements"),
        F.min_by("sql_id", F.struct(-F.col("n"), "sql_id")).alias("top_sql_id"))
    names = db_objects.select(F.col("object_id").alias("object_no"), "owner", "object_name", "num_rows")
    return per_table.join(names, "object_no", "left").select(
        "object_no", "owner", "object_name", "num_rows", "samples", "read_bytes", "statements", "top_sql_id",
    ).orderBy(F.col("samples").desc(), "object_no")


def slow_hours(sqlstat_deltas: DataFrame, snap_calendar: DataFrame, factor: float = 2) -> DataFrame:
    """Hours in which a statement took over ``factor`` times its usual time per execution.

    Usual is the median over the statement's hours with executions, all
    plans and instances together.  ``lost_s`` is the time that the hour's
    executions took beyond it, and the percentages say whether the hour went
    to CPU or to reads.  The window holds one row per hour of a statement,
    so it is bounded by the time span and not by the statistics rows.
    """
    rows = calendar_stats(sqlstat_deltas, snap_calendar,
                          ["executions_delta", "elapsed_time_delta", "cpu_time_delta", "iowait_delta"])
    hours = rows.groupBy("sql_id", hour_floor("begin_interval_time").alias("hour")).agg(
        F.sum("executions_delta").alias("executions"), F.sum("elapsed_time_delta").alias("elapsed"),
        F.sum("cpu_time_delta").alias("cpu"), F.sum("iowait_delta").alias("iowait"),
    ).where("executions > 0 and elapsed is not null")
    hours = hours.withColumn("s_per_exec", F.col("elapsed") / F.lit(1e6) / F.col("executions"))
    usual = F.median("s_per_exec").over(Window.partitionBy("sql_id"))
    over = F.col("s_per_exec") - F.col("usual_s_per_exec")
    return hours.withColumn("usual_s_per_exec", usual).where(
        F.col("s_per_exec") > F.lit(float(factor)) * F.col("usual_s_per_exec")
    ).select(
        "sql_id", "hour", "executions", "s_per_exec", "usual_s_per_exec", (over * F.col("executions")).alias("lost_s"),
        F.try_divide(F.lit(100.0) * F.col("cpu"), F.col("elapsed")).alias("cpu_pct"),
        F.try_divide(F.lit(100.0) * F.col("iowait"), F.col("elapsed")).alias("iowait_pct"),
    ).orderBy(F.col("lost_s").desc(), "sql_id", "hour")


def of_statements(df: DataFrame, sql_ids: Sequence[str] | None) -> DataFrame:
    """The rows of the given statements, or all rows that have a statement."""
    return df.where(F.col("sql_id").isNotNull() if sql_ids is None else F.col("sql_id").isin(list(sql_ids)))


def statement_dossier(session_samples: DataFrame, sqlstat_deltas: DataFrame, sql_texts: DataFrame,
                      db_objects: DataFrame, sql_ids: Sequence[str] | None = None) -> DataFrame:
    """One row per statement: its text, plans and cost, and what most of its samples show.

    Statements come from samples, statistics and texts alike.  The main
    event, module and object are those with the most samples (ties to the
    smallest name); an event that is missing is time on CPU, missing modules
    and unknown objects don't compete.  Samples are counted once, per
    combination of the three, and the counts are then summed by each.
    """
    samples = distinct_samples(session_samples, ["sql_id", "event", "module", "current_obj_no", "blocking_session"],
                               blank_to_null("sql_id").isNotNull())
    counts = of_statements(samples, sql_ids).groupBy("sql_id", "event", "module", "current_obj_no").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocking_session").alias("blocked"))
    names = db_objects.select(F.col("object_id").alias("current_obj_no"), "object_name")
    shown = {"event": F.coalesce(blank_to_null("event"), F.lit("ON CPU")), "module": blank_to_null("module"),
             "object": F.col("object_name")}
    by_value = counts.join(names, "current_obj_no", "left").select(
        "sql_id", "n", "blocked",
        F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in shown.items()])),
    ).groupBy("sql_id", "kind", "value").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))

    def main(kind: str):
        named = (F.col("kind") == kind) & F.col("value").isNotNull()
        return F.min_by("value", F.when(named, F.struct(-F.col("n"), "value"))).alias(f"main_{kind}")

    of_events = F.col("kind") == "event"  # every sample has exactly one
    activity = by_value.groupBy("sql_id").agg(
        F.sum(F.when(of_events, F.col("n"))).alias("samples"),
        F.sum(F.when(of_events, F.col("blocked"))).alias("blocked_samples"), *[main(kind) for kind in shown])
    stats = of_statements(sqlstat_deltas, sql_ids).select(
        *STATS_KEY, "executions_delta", "elapsed_time_delta").distinct()
    cost = stats.groupBy("sql_id").agg(
        F.count_distinct("plan_hash_value").alias("plans"), F.sum("executions_delta").alias("executions"),
        (F.sum("elapsed_time_delta") / F.lit(1e6)).alias("elapsed_s"))
    texts = of_statements(statement_text(sql_texts), sql_ids)
    none = F.lit(0).cast("long")
    return activity.join(cost, "sql_id", "full").join(texts, "sql_id", "full").select(
        "sql_id", "sql_text", F.coalesce("plans", none).alias("plans"), "executions", "elapsed_s",
        F.coalesce("samples", none).alias("samples"), F.coalesce("blocked_samples", none).alias("blocked_samples"),
        "main_event", "main_module", "main_object")
