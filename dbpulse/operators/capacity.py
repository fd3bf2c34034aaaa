"""Capacity and schema-health reports: unused indexes, change rates, sizes, statistics age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.expressions import round_ratio, scaled_ratio, ts_lit
from dbpulse.operators.common import MIB


def unused_indexes(db_objects: DataFrame, session_samples: DataFrame, plan_lines: DataFrame,
                   mod_captures: DataFrame, owner: str = "APPOWN",
                   since: str = "2026-03-02 00:00:00") -> DataFrame:
    """Candidate unused indexes of an owner, with table size and recent changes.

    Candidates are the owner's index names, minus names on an archived index
    plan line that some sample since ``since`` ran on, minus every name in a
    cached plan (distinct set differences, applied left to right).  Indexes
    are matched by name only and sampling can miss short uses, so the result
    lists candidates, not proof.  Samples are first reduced to the distinct
    plan lines they touched (filtered by the plan-line keys of index lines),
    so the large side only ever shuffles three narrow columns.
    """
    indexes = db_objects.where((F.col("owner") == owner) & (F.col("object_type") == "INDEX"))
    candidates = indexes.select("object_name").distinct()
    index_lines = (plan_lines
                   .where((F.col("plan_source") == "history") & (F.col("object_type") == "INDEX"))
                   .select("sql_id", F.col("plan_hash_value").alias("sql_plan_hash_value"),
                           F.col("id").alias("sql_plan_line_id"), "object_name"))
    line_keys = index_lines.select("sql_id", "sql_plan_hash_value", "sql_plan_line_id").distinct()
    touched = (session_samples.where(F.col("sample_time") >= ts_lit(since))
               .select("sql_id", "sql_plan_hash_value", "sql_plan_line_id")
               .join(line_keys, ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"], "left_semi")
               .distinct())
    used = index_lines.join(touched, ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"],
                            "left_semi").select("object_name")
    cached = plan_lines.where(F.col("plan_source") == "cursor").select("object_name")
    unused = candidates.subtract(used).subtract(cached)

    latest_mod = (mod_captures.where(F.col("table_owner") == owner)
                  .select("table_name", "capture_time",
                          (F.coalesce("inserts", F.lit(0)) + F.coalesce("updates", F.lit(0))
                           + F.coalesce("deletes", F.lit(0))).alias("changes"))
                  .groupBy("table_name")
                  .agg(F.max(F.struct("capture_time", "changes")).getField("changes").alias("changes")))
    tables = (db_objects.where((F.col("owner") == owner) & (F.col("object_type") == "TABLE"))
              .groupBy(F.col("object_name").alias("table_name"))
              .agg(F.max("last_analyzed").alias("last_analyzed")))
    rows = (indexes.join(unused, "object_name", "left_semi")
            .select(F.col("object_name").alias("index_name"), "table_name", "num_rows")
            .join(latest_mod, "table_name", "left")
            .join(tables, "table_name", "left"))
    return rows.select(
        "index_name", "table_name",
        round_ratio("num_rows", F.lit(1_000_000), 2).alias("rows_m"),
        round_ratio(F.coalesce("changes", F.lit(0)), F.lit(1_000_000), 2).alias("dml_m"),
        "last_analyzed", "num_rows",
    ).orderBy(F.col("num_rows").desc_nulls_last(), "index_name").drop("num_rows")


def capture_deltas(mod_captures: DataFrame) -> DataFrame:
    """Differences between consecutive change-counter captures of each table.

    Captures are distinct rows ordered per (owner, table) by their change
    timestamp, ties by inserts, updates and deletes; those without one are
    left out, since no gap can be measured.  A counter
    that dropped back after a statistics gathering gives a negative delta,
    kept as is.  ``gap_h`` is hours between the two timestamps in integer
    hundredths (rounded half away from zero); the first capture of each
    table has no predecessor and is dropped.
    """
    caps = mod_captures.where(F.col("timestamp").isNotNull()).distinct()
    w = Window.partitionBy("table_owner", "table_name").orderBy(
        "timestamp", F.col("inserts").asc_nulls_last(),
        F.col("updates").asc_nulls_last(), F.col("deletes").asc_nulls_last())
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    d = caps.select(
        "table_owner", "table_name", "timestamp",
        F.row_number().over(w).alias("n"),
        (F.col("inserts") - F.lag("inserts").over(w)).alias("d_ins"),
        (F.col("updates") - F.lag("updates").over(w)).alias("d_upd"),
        (F.col("deletes") - F.lag("deletes").over(w)).alias("d_del"),
        scaled_ratio(micros - F.lag(micros).over(w), F.lit(3_600_000_000), 2).alias("gap_h"))
    return d.where(F.col("n") > 1)


def dml_rates(mod_captures: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Per table: total and mean hourly inserts, updates and deletes, with its row count.

    Rates are delta / gap per capture, a zero gap giving no rate; the mean
    of the rates is unweighted and rounded to whole numbers.  The first time
    shown is that of the second capture, since the first has no delta.
    """
    d = capture_deltas(mod_captures)

    def rate(c: str):
        return F.when(F.col("gap_h") != 0, F.col(c) * F.lit(100.0) / F.col("gap_h"))

    g = d.groupBy("table_owner", "table_name").agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.sum("d_ins").cast("long").alias("inserts"),
        F.sum("d_upd").cast("long").alias("updates"),
        F.sum("d_del").cast("long").alias("deletes"),
        F.avg(rate("d_ins")).alias("r_ins"), F.avg(rate("d_upd")).alias("r_upd"),
        F.avg(rate("d_del")).alias("r_del"))
    rows = (db_objects.where(F.col("object_type") == "TABLE")
            .groupBy(F.col("owner").alias("table_owner"), F.col("object_name").alias("table_name"))
            .agg(F.max("num_rows").alias("num_rows")))
    out = g.join(rows, ["table_owner", "table_name"], "left")
    return out.select(
        "table_owner", "table_name", "first_time", "last_time", "inserts", "updates", "deletes",
        F.round("r_ins", 0).alias("inserts_per_hour"),
        F.round("r_upd", 0).alias("updates_per_hour"),
        F.round("r_del", 0).alias("deletes_per_hour"),
        "num_rows",
    ).orderBy("table_owner", "table_name")


def segment_sizes(db_objects: DataFrame, owner: str | None = None,
                  tablespace: str | None = None) -> DataFrame:
    """MiB per owner, tablespace and segment name, largest first."""
    df = db_objects
    if owner is not None:
        df = df.where(F.col("owner") == owner)
    if tablespace is not None:
        df = df.where(F.col("tablespace_name") == tablespace)
    return (df.groupBy("owner", "tablespace_name", "object_name")
            .agg((F.sum("bytes") / F.lit(MIB)).alias("mib"))
            .orderBy(F.col("mib").desc_nulls_last(), "owner", "tablespace_name", "object_name"))


def stats_freshness(db_objects: DataFrame, owner: str | None = None) -> DataFrame:
    """Tables with their temporary flag and last analysis, newest first, never analysed last."""
    df = db_objects.where(F.col("object_type") == "TABLE")
    if owner is not None:
        df = df.where(F.col("owner") == owner)
    return df.select(
        "object_id", "owner", F.col("object_name").alias("table_name"), "temporary", "last_analyzed",
    ).orderBy(F.col("last_analyzed").desc_nulls_last(), "owner", "table_name", "object_id")
