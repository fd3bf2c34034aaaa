"""Space and optimizer-statistics reports.

Inputs (column names lower-cased):

* ``data_files`` / ``free_space``: tablespace_name, bytes
* ``temp_space``: tablespace_name, bytes_used, bytes_free
* ``subpartitions``: table_name, subpartition_name, num_rows, blocks
* ``segment_space``: segment_owner, segment_name, segment_type, tablespace_name,
  allocated_space, used_space, reclaimable_space, chain_pcent, recommendations
* ``table_stats_history``: owner, table_name, stats_update_time and the statistics
  (num_rows, blocks, avg_row_len, ...)

When the telemetry has no space probe, :func:`segment_space_from_deltas`
derives allocated and used space from the newest segment statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dbpulse.functions.expressions import round_ratio, scaled_ratio, ts_lit
from dbpulse.operators.common import MIB, total_over
from dbpulse.operators.periods import in_force

STAT_COLUMNS = ("num_rows", "blocks", "avg_row_len")


def tablespace_usage(data_files: DataFrame, free_space: DataFrame) -> DataFrame:
    """Used, free and total MiB and whole percent free per tablespace, with overall used GiB.

    Sizes are rounded to whole MiB before subtracting; a tablespace without
    free extents has 0 free.  Files and free extents are aggregated before
    they meet, and the overall figure is a window over the per-tablespace rows.
    """
    total = data_files.groupBy("tablespace_name").agg(
        scaled_ratio(F.sum("bytes"), F.lit(2 ** 20)).alias("total_mib"))
    free = free_space.groupBy(F.col("tablespace_name").alias("free_tablespace")).agg(
        scaled_ratio(F.sum("bytes"), F.lit(2 ** 20)).alias("free_mib"))
    # Null-safe, so files without a tablespace name still meet their free extents.
    j = total.join(free, total["tablespace_name"].eqNullSafe(free["free_tablespace"]), "left").drop(
        "free_tablespace").withColumn("free_mib", F.coalesce("free_mib", F.lit(0).cast("long")))
    j = j.withColumn("used_mib", F.col("total_mib") - F.col("free_mib"))
    overall = total_over(F.sum("used_mib"))
    return j.select(
        "tablespace_name", "used_mib", "free_mib", "total_mib",
        round_ratio(F.col("free_mib") * F.lit(100), F.col("total_mib"), 0).alias("pct_free"),
        (overall / F.lit(1024.0)).alias("all_used_gib"),
    ).orderBy("tablespace_name")


def temp_usage(temp_space: DataFrame) -> DataFrame:
    """Used GiB and free bytes per temporary tablespace (the units differ on purpose)."""
    return temp_space.groupBy("tablespace_name").agg(
        (F.sum("bytes_used") / F.lit(1024.0 ** 3)).alias("used_gib"),
        F.sum("bytes_free").alias("free_bytes")).orderBy("tablespace_name")


def subpartition_sizes(table: DataFrame, by: Sequence[str], block_size: int = 8192) -> DataFrame:
    """Rows, files and MiB at a block size per partition of a table stored in files, most rows first.

    ``table`` is read from a folder partitioned by the columns ``by``.  Sizes
    are those of the files, each rounded up to whole blocks, and rows are
    counted from the files' footers: no column is read.
    """
    files = table.groupBy(*by, F.col("_metadata.file_path").alias("file_path")).agg(
        F.count("*").alias("n"), F.max("_metadata.file_size").alias("size"))
    blocks = F.sum(F.ceil(F.col("size") / F.lit(block_size)))
    return files.groupBy(*by).agg(
        F.sum("n").alias("num_rows"), F.count("*").alias("files"), (blocks * F.lit(block_size) / F.lit(MIB)).alias("mib"),
    ).orderBy(F.col("num_rows").desc(), *by)


def segment_space_from_deltas(segment_deltas: DataFrame, objects: DataFrame) -> DataFrame:
    """Allocated and used space per segment as of its newest snapshot, with owner and type.

    The newest row per object is picked with ``max_by`` over a struct, an
    aggregate that combines map-side, so no object's history is gathered
    in one place.
    """
    newest = segment_deltas.where(F.col("space_allocated_total").isNotNull()).groupBy("obj_no").agg(
        F.max_by(F.struct("space_allocated_total", "space_used_total"),
                 F.struct("snap_id", "instance_number")).alias("s"))
    o = objects.select(F.col("object_id").alias("obj_no"), F.col("owner").alias("segment_owner"),
                       F.col("object_name").alias("segment_name"),
                       F.col("object_type").alias("segment_type"), "tablespace_name")
    return newest.join(o, "obj_no", "inner").select(
        "segment_owner", "segment_name", "segment_type", "tablespace_name",
        F.col("s.space_allocated_total").alias("allocated_space"),
        F.col("s.space_used_total").alias("used_space"),
        F.lit(None).cast("long").alias("reclaimable_space"),
        F.lit(None).cast("double").alias("chain_pcent"),
        F.lit(None).cast("string").alias("recommendations"))


def space_usage(segment_space: DataFrame, owner: str | None = None, name: str | None = None,
                kind: str | None = None) -> DataFrame:
    """Used and allocated space, chained-row percent and allocated / used * 100 per segment."""
    df = segment_space
    for col, val in (("segment_owner", owner), ("segment_name", name), ("segment_type", kind)):
        if val is not None:
            df = df.where(F.col(col) == val)
    return df.select(
        "segment_owner", "segment_name", "segment_type", "used_space", "allocated_space", "chain_pcent",
        F.try_divide(F.col("allocated_space") * F.lit(100.0), F.col("used_space")).alias("alloc_pct_of_used"),
    ).orderBy("segment_owner", "segment_name")


def reclaimable_space(segment_space: DataFrame, owner: str | None = None) -> DataFrame:
    """Allocated, used and reclaimable MiB (2 places) with advice, most reclaimable first.

    A missing reclaimable figure falls back to allocated minus used.
    """
    df = segment_space if owner is None else segment_space.where(F.col("segment_owner") == owner)
    reclaim = F.coalesce(F.col("reclaimable_space"), F.col("allocated_space") - F.col("used_space"))
    out = df.select(
        "segment_owner", "segment_name", "segment_type",
        round_ratio("allocated_space", F.lit(2 ** 20), 2).alias("allocated_mib"),
        round_ratio("used_space", F.lit(2 ** 20), 2).alias("used_mib"),
        round_ratio(reclaim, F.lit(2 ** 20), 2).alias("reclaimable_mib"),
        "recommendations")
    return out.orderBy(F.col("reclaimable_mib").desc_nulls_last(), "segment_owner", "segment_name")


def stats_history(table_stats_history: DataFrame, table: str, owner: str | None = None) -> DataFrame:
    """A table's archived statistics versions, newest first."""
    df = table_stats_history.where(F.col("table_name") == table)
    if owner is not None:
        df = df.where(F.col("owner") == owner)
    return df.orderBy(F.col("stats_update_time").desc())


def _in_force(time, columns: Sequence[str]) -> Column:
    """The newest version of a table's statistics at or before ``time``, as an aggregate."""
    at = ts_lit(time)
    return F.max_by(F.struct("stats_update_time", *columns),
                    F.when(F.col("stats_update_time") <= at, F.col("stats_update_time")))


def stats_as_of(table_stats_history: DataFrame, time) -> DataFrame:
    """The statistics version of each table in force at ``time`` (latest update at or before it)."""
    others = [c for c in table_stats_history.columns if c not in ("owner", "table_name", "stats_update_time")]
    versions = table_stats_history.groupBy("owner", "table_name").agg(_in_force(time, others).alias("v"))
    return versions.where("v is not null").select("owner", "table_name", "v.*")


def plan_appearances(sqlstat_deltas: DataFrame, snap_calendar: DataFrame, plan_lines: DataFrame,
                     db_objects: DataFrame) -> DataFrame:
    """When each plan of a statement first ran, the plan it replaced and when that appeared, for each of its tables.

    An index of the plan counts as its table.
    """
    snaps = snap_calendar.select("snap_id", "instance_number", "end_interval_time")
    plans = sqlstat_deltas.select("sql_id", "plan_hash_value", "snap_id", "instance_number").join(
        snaps, ["snap_id", "instance_number"]).groupBy("sql_id", "plan_hash_value").agg(
        F.min("end_interval_time").alias("appeared"))
    order = Window.partitionBy("sql_id").orderBy("appeared", "plan_hash_value")
    plans = plans.withColumns({"previous_plan": F.lag("plan_hash_value").over(order),
                               "previous_appeared": F.lag("appeared").over(order)})
    tables = plan_lines.select("sql_id", "plan_hash_value", F.col("object_no").alias("object_id")).distinct().join(
        db_objects.select("object_id", "owner", "table_name"), "object_id").drop("object_id").distinct()
    return plans.join(tables, ["sql_id", "plan_hash_value"])


def plan_statistics(appearances: DataFrame, table_stats_history: DataFrame) -> DataFrame:
    """The statistics of each of a plan's tables that were in force when the plan first ran; NULL before the first."""
    found = in_force(appearances, table_stats_history, ["owner", "table_name"], "appeared", "stats_update_time")
    return found.select("sql_id", "plan_hash_value", "appeared", "owner", "table_name",
                        *[F.col("version").getField(c).alias(c) for c in ("stats_update_time", *STAT_COLUMNS)])


def plan_change_causes(appearances: DataFrame, table_stats_history: DataFrame) -> DataFrame:
    """Tables whose statistics were gathered between a statement's previous plan and its new one.

    Shows the latest such gathering, with its row count and the one known
    when the previous plan appeared.
    """
    keys = ["owner", "table_name"]
    versions = table_stats_history.select(*keys, "stats_update_time", "num_rows")
    changed = appearances.where("previous_plan is not null")
    before = in_force(changed, versions, keys, "previous_appeared", "stats_update_time").withColumn(
        "num_rows_before", F.col("version.num_rows")).drop("version")
    now = in_force(before, versions, keys, "appeared", "stats_update_time")
    return now.where(F.col("version.stats_update_time") > F.col("previous_appeared")).select(
        "sql_id", "plan_hash_value", *keys, "previous_plan", "appeared",
        F.col("version.stats_update_time").alias("gathered"), "num_rows_before", F.col("version.num_rows").alias("num_rows"))


def stats_diff(table_stats_history: DataFrame, time1, time2, threshold_pct: float = 5,
               columns: Sequence[str] = STAT_COLUMNS) -> DataFrame:
    """Each table statistic that moved by more than ``threshold_pct`` between two times.

    Both versions of a table are picked in one aggregate and unpivoted to
    one row per statistic; a table without statistics at one of the times
    shows up too.  The change is relative to the earlier value.
    """
    versions = table_stats_history.groupBy("owner", "table_name").agg(
        _in_force(time1, columns).alias("v1"), _in_force(time2, columns).alias("v2"))
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(f"v1.{c}").cast("double").alias("value1"),
                                        F.col(f"v2.{c}").cast("double").alias("value2")) for c in columns]))
    j = versions.select("owner", "table_name", pairs)
    change = F.try_divide((F.col("value2") - F.col("value1")) * F.lit(100.0), F.abs(F.col("value1")))
    out = j.withColumn("pct_change", change)
    moved = (F.abs(F.col("pct_change")) > F.lit(float(threshold_pct))) | \
        (F.col("value1").isNull() != F.col("value2").isNull()) | \
        ((F.col("value1") == 0) & (F.col("value2") != 0))
    return out.where(moved).orderBy("owner", "table_name", "statistic")


def tablespace_forecast(file_space: DataFrame, segment_deltas: DataFrame, snap_calendar: DataFrame,
                        db_objects: DataFrame) -> DataFrame:
    """Days until each tablespace is full, from its free space and the growth of the segments in it.

    An object's growth is its size at the last snapshot less that at its
    first.  A tablespace that doesn't grow has no day when it is full.
    """
    def mib(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("bytes"))), F.lit(0)) / F.lit(MIB)

    spaces = file_space.groupBy("tablespace_name").agg(
        mib("FILE").alias("total_mib"), mib("FREE").alias("free_mib"), F.count_if(F.col("kind") == "FILE").alias("files"))
    sizes = segment_deltas.where("space_used_total is not null").groupBy("obj_no", "snap_id").agg(
        F.max("space_used_total").alias("size"))
    growth = sizes.groupBy("obj_no").agg((F.max_by("size", "snap_id") - F.min_by("size", "snap_id")).alias("growth"))
    placed = db_objects.select(F.col("object_id").alias("obj_no"), "tablespace_name")
    grown = growth.join(placed, "obj_no").groupBy("tablespace_name").agg(F.sum("growth").alias("growth"))
    begin = F.col("begin_interval_time").cast("timestamp")
    days = snap_calendar.select((F.unix_micros(F.max(begin)) - F.unix_micros(F.min(begin))) / F.lit(86400e6)).scalar()
    out = spaces.where("files > 0").join(grown, "tablespace_name", "left").withColumn(
        "growth_mib_per_day", F.coalesce(F.try_divide(F.col("growth") / F.lit(MIB), days), F.lit(0.0)))
    return out.select(
        "tablespace_name", "total_mib", "free_mib", "growth_mib_per_day",
        F.when(F.col("growth_mib_per_day") > 0, F.col("free_mib") / F.col("growth_mib_per_day")).alias("days_to_full"),
    ).orderBy(F.col("days_to_full").asc_nulls_last(), "tablespace_name")
