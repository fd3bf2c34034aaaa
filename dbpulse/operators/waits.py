"""Undo, segment I/O and wait-histogram reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.expressions import hour_floor, in_period, round_ratio, trim_blanks
from dbpulse.sources.schemas import KEYS

Period = Sequence | None

# The three storage read events, in column order: single block, list of blocks, multiblock.
STORAGE_READ_EVENTS = (
    "cell single block physical read",
    "cell list of blocks physical read",
    "cell multiblock physical read",
)
READ_LATENCY_COLUMNS = ("single_block_ms", "block_list_ms", "multiblock_ms")

# Histogram bucket upper bounds (ms) that get their own percentage column.
BUCKETS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512)


def undo_statement(col: str = "maxquerysqlid") -> Column:
    """The statement an undo interval is credited to: id without outer blanks, empty as NULL."""
    trimmed = trim_blanks(col)
    return F.when(trimmed != F.lit(""), trimmed)


def undo_by_statement(undo_intervals: DataFrame, period: Period = None,
                      sql_id: str | None = None) -> DataFrame:
    """Undo blocks per longest-running statement of each interval, over every instance.

    An interval's undo is credited to its longest query, which need not be
    the statement that generated it; intervals with no statement form one
    NULL group.
    """
    df = undo_intervals.where(in_period("begin_time", period)).select(
        undo_statement().alias("sql_id"), "begin_time", "undoblks")
    if sql_id is not None:
        df = df.where(F.col("sql_id") == sql_id)
    return df.groupBy("sql_id").agg(
        F.min("begin_time").alias("first_begin"),
        F.max("begin_time").alias("last_begin"),
        F.count(F.lit(1)).alias("intervals"),
        F.sum("undoblks").cast("long").alias("undo_blocks"),
    ).orderBy(F.col("undo_blocks").asc(), "sql_id")


def undo_by_hour(undo_intervals: DataFrame, period: Period = None) -> DataFrame:
    """Undo intervals and blocks per credited statement and hour."""
    df = undo_intervals.where(in_period("begin_time", period))
    return df.groupBy(undo_statement().alias("sql_id"), hour_floor("begin_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("undoblks").cast("long").alias("undo_blocks"),
    ).orderBy("hour", F.col("undo_blocks").desc(), "sql_id")


def undo_interval_list(undo_intervals: DataFrame, sql_id: str | Column,
                       period: Period = None) -> DataFrame:
    """The raw undo intervals credited to one statement, as stored."""
    target = F.lit(sql_id) if isinstance(sql_id, str) else sql_id
    return (undo_intervals
            .where(in_period("begin_time", period) & (undo_statement() == target))
            .select(*[f for f in undo_intervals.columns])
            .orderBy("begin_time", "instance_number"))


def most_undo_statement(undo_intervals: DataFrame) -> Column:
    """The statement credited with the most undo blocks (ties to the smallest id), as a scalar."""
    per = (undo_intervals.select(undo_statement().alias("sql_id"), "undoblks")
           .where(F.col("sql_id").isNotNull())
           .groupBy("sql_id").agg(F.sum("undoblks").alias("b")))
    return per.orderBy(F.col("b").desc(), "sql_id").limit(1).select("sql_id").scalar()


def _segments_on_calendar(segment_deltas: DataFrame, snap_calendar: DataFrame, columns: list[str],
                          instance: int, period: Period, same_instance: bool) -> DataFrame:
    """Distinct segment rows stamped by one instance's calendar, joined on snapshot alone."""
    cal = (snap_calendar.where((F.col("instance_number") == instance)
                               & in_period("begin_interval_time", period))
           .select("snap_id", "begin_interval_time").dropDuplicates(["snap_id"]))
    key = KEYS["segment_deltas"]
    seg = segment_deltas.select(*dict.fromkeys(key + columns))
    if same_instance:
        seg = seg.where(F.col("instance_number") == instance)
    return seg.join(cal, "snap_id", "inner").dropDuplicates(key)


def segment_reads(segment_deltas: DataFrame, snap_calendar: DataFrame, db_objects: DataFrame,
                  period: Period = None, instance: int = 2, same_instance: bool = False) -> DataFrame:
    """Logical and physical reads per object name over a period.

    Segment rows join the calendar of one instance on snapshot alone, so
    rows of every instance count once per snapshot that instance recorded
    (``same_instance`` keeps only that instance's rows).  Objects of
    different owners with one name merge.  Reads are summed per object
    number before the catalog join.
    """
    seg = _segments_on_calendar(segment_deltas, snap_calendar,
                                ["logical_reads_delta", "physical_reads_delta"],
                                instance, period, same_instance)
    per_obj = seg.groupBy("obj_no").agg(F.sum("logical_reads_delta").alias("lr"),
                                        F.sum("physical_reads_delta").alias("pr"))
    names = db_objects.select(F.col("object_id").alias("obj_no"), "object_name")
    return (per_obj.join(names, "obj_no", "inner")
            .groupBy("object_name")
            .agg(F.sum("lr").cast("long").alias("logical_reads"),
                 F.sum("pr").cast("long").alias("physical_reads"))
            .orderBy(F.col("logical_reads").desc_nulls_last(), "object_name"))


def segment_growth(segment_deltas: DataFrame, snap_calendar: DataFrame, db_objects: DataFrame,
                   object_name: str | Column, instance: int = 2, period: Period = None) -> DataFrame:
    """Allocated and used space of one named object at each snapshot, not aggregated."""
    target = F.lit(object_name) if isinstance(object_name, str) else object_name
    seg = _segments_on_calendar(segment_deltas, snap_calendar,
                                ["space_allocated_total", "space_used_total"],
                                instance, period, False)
    ids = db_objects.where(F.col("object_name") == target).select(
        F.col("object_id").alias("obj_no")).distinct()
    return seg.join(ids, "obj_no", "left_semi").select(
        "begin_interval_time", "instance_number", "obj_no", "space_allocated_total",
        "space_used_total",
    ).orderBy(F.col("begin_interval_time").desc(), "instance_number", "obj_no")


def largest_object(segment_deltas: DataFrame, db_objects: DataFrame) -> Column:
    """The name of the object with the largest allocated space seen, as a scalar."""
    names = db_objects.select(F.col("object_id").alias("obj_no"), "object_name")
    sized = (segment_deltas.groupBy("obj_no").agg(F.max("space_allocated_total").alias("a"))
             .join(names, "obj_no", "inner"))
    return sized.orderBy(F.col("a").desc_nulls_last(), "object_name").limit(1).select(
        "object_name").scalar()


def _histogram_hours(wait_histogram: DataFrame, snap_calendar: DataFrame, counts: DataFrame | None,
                     events: Sequence[str], period: Period) -> DataFrame:
    """Histogram rows (or their deltas) stamped with the hour of their snapshot."""
    cal = (snap_calendar.where(in_period("begin_interval_time", period))
           .select("snap_id", "instance_number", hour_floor("begin_interval_time").alias("hour"))
           .dropDuplicates(["snap_id", "instance_number"]))
    rows = counts if counts is not None else wait_histogram.where(
        F.col("event_name").isin(list(events))).select(
        "snap_id", "instance_number", "event_name", "wait_time_milli",
        F.col("wait_count").alias("n"))
    return rows.join(cal, ["snap_id", "instance_number"], "inner")


def wait_distribution(wait_histogram: DataFrame, snap_calendar: DataFrame,
                      events: Sequence[str] = STORAGE_READ_EVENTS, period: Period = None,
                      cumulative: bool = False) -> DataFrame:
    """Per hour and event: percent of waits in each bucket from 1 to 512 ms, and the mean wait.

    By default counts are summed as stored, though they are running totals;
    with ``cumulative=True`` they are first differenced per instance, event
    and bucket (see :func:`histogram_deltas`), so each hour shows only its
    own waits.  Buckets above 512 ms count in the total but get no column.
    """
    deltas = histogram_deltas(wait_histogram, events) if cumulative else None
    rows = _histogram_hours(wait_histogram, snap_calendar, deltas, events, period)
    aggs = [F.sum("n").alias("t"), F.sum(F.col("n") * F.col("wait_time_milli")).alias("w")]
    aggs += [F.sum(F.when(F.col("wait_time_milli") == b, F.col("n"))).alias(f"c{b}") for b in BUCKETS]
    g = rows.groupBy("hour", "event_name").agg(*aggs)
    return g.select(
        "hour", "event_name",
        *[round_ratio(F.col(f"c{b}") * F.lit(100), F.col("t"), 2).alias(f"pct_{b}") for b in BUCKETS],
        round_ratio("w", "t", 2).alias("mean_ms"),
    ).orderBy("hour", "event_name")


def _latency_pivot(rows: DataFrame, events: Sequence[str]) -> DataFrame:
    """One row per hour with a rounded weighted mean wait per event in its own column."""
    aggs = []
    for i, ev in enumerate(events):
        hit = F.col("event_name") == ev
        aggs += [F.sum(F.when(hit, F.col("n") * F.col("wait_time_milli"))).alias(f"w{i}"),
                 F.sum(F.when(hit, F.col("n"))).alias(f"t{i}")]
    g = rows.groupBy("hour").agg(*aggs)
    names = READ_LATENCY_COLUMNS if len(events) == len(READ_LATENCY_COLUMNS) else [
        f"mean_ms_{i + 1}" for i in range(len(events))]
    return g.select("hour", *[round_ratio(f"w{i}", f"t{i}", 2).alias(names[i])
                              for i in range(len(events))]).orderBy("hour")


def read_latency(wait_histogram: DataFrame, snap_calendar: DataFrame, period: Period = None,
                 cumulative: bool = False,
                 events: Sequence[str] = STORAGE_READ_EVENTS) -> DataFrame:
    """Hourly mean wait of single-block, block-list and multiblock storage reads, side by side.

    Counts are summed as stored unless ``cumulative`` asks for per-snapshot
    differences first.  The events become columns by conditional
    aggregation in a single grouping pass.
    """
    deltas = histogram_deltas(wait_histogram, events) if cumulative else None
    rows = _histogram_hours(wait_histogram, snap_calendar, deltas, events, period)
    return _latency_pivot(rows, events)


def histogram_deltas(wait_histogram: DataFrame, events: Sequence[str] | None = None) -> DataFrame:
    """Per-snapshot differences of the running wait counts, per instance, event and bucket.

    A count that fell (the instance restarted) contributes itself; each
    series' first row has no delta and is dropped.  Series are short (one
    row per snapshot), so the window partitions are small.
    """
    df = wait_histogram
    if events is not None:
        df = df.where(F.col("event_name").isin(list(events)))
    w = Window.partitionBy("instance_number", "event_name", "wait_time_milli").orderBy("snap_id")
    prev = F.lag("wait_count").over(w)
    d = df.select("snap_id", "instance_number", "event_name", "wait_time_milli",
                  F.when(F.col("wait_count") < prev, F.col("wait_count"))
                  .otherwise(F.col("wait_count") - prev).alias("n"))
    return d.where(F.col("n").isNotNull())


def read_latency_deltas(wait_histogram: DataFrame, snap_calendar: DataFrame,
                        period: Period = None) -> DataFrame:
    """Hourly mean storage read waits from per-snapshot differences of the running counts."""
    return read_latency(wait_histogram, snap_calendar, period, cumulative=True)
