"""Buffer-cache, system-metric, wait-event and storage-thread reports.

Inputs (column names lower-cased):

* ``buffer_pool_stats``: snap_id, instance_number, name, and the pool counters
* ``buffer_contents``: snap_date (capture time), obj_name, blocks, pct (share of the cache)
* ``metric_summary``: begin_time, end_time, instance_number, metric_name, average
* ``system_events``: event, wait_class, average_wait (ms), time_waited_fg
* ``storage_threads``: snapshot_time, sql_id and the thread columns

Where the telemetry has no metric summary or system-event view, both can
be derived from tables it does have: :func:`metrics_from_segments` and
:func:`events_from_histogram`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.expressions import in_period, round_ratio, stddev_or_zero, trim_blanks
from dbpulse.operators.common import total_over
from dbpulse.operators.waits import histogram_deltas

Period = Sequence | None

# Wait classes left out of foreground wait-time shares by default.
IDLE_CLASSES = ("Idle", "Network", "Other", "Administrative", "Configuration")


def buffer_pool_history(buffer_pool_stats: DataFrame, instance: int) -> DataFrame:
    """Buffer-pool statistics snapshots for one instance, newest first."""
    return buffer_pool_stats.where(F.col("instance_number") == instance).orderBy(F.col("snap_id").desc())


def buffer_share_series(buffer_contents: DataFrame, object_name: str, period: Period = None) -> DataFrame:
    """Mean cache share of one object per capture, over captures where the share is positive."""
    df = buffer_contents.where((F.col("obj_name") == object_name) & (F.col("pct") > 0)
                               & in_period("snap_date", period))
    return (df.groupBy("snap_date", "obj_name").agg(F.avg("pct").alias("pct"))
            .orderBy(F.col("snap_date").desc()))


def buffer_occupancy(buffer_contents: DataFrame, period: Period = None,
                     hours: tuple[int, int] | None = None) -> DataFrame:
    """Per object: summed cached blocks, mean and deviation of share, first and last capture.

    The deviation of a single capture is 0, not NULL.
    """
    df = buffer_contents.where(in_period("snap_date", period))
    if hours is not None:
        df = df.where(F.hour("snap_date").between(hours[0], hours[1]))
    return df.groupBy("obj_name").agg(
        F.sum("blocks").alias("blocks"), F.avg("pct").alias("avg_pct"),
        stddev_or_zero("pct").alias("stddev_pct"),
        F.min("snap_date").alias("first_capture"), F.max("snap_date").alias("last_capture"),
    ).orderBy(F.col("blocks").desc_nulls_last(), "obj_name")


def metric_series(metric_summary: DataFrame, metric: str, instance: int, period: Period = None) -> DataFrame:
    """Interval averages of one system metric for an instance, newest first."""
    return (metric_summary.where((F.col("metric_name") == metric) & (F.col("instance_number") == instance)
                                 & in_period("begin_time", period))
            .select("begin_time", "end_time", "average").orderBy(F.col("begin_time").desc()))


def metrics_from_segments(segment_deltas: DataFrame, snap_calendar: DataFrame) -> DataFrame:
    """A metric summary per snapshot and instance computed from segment statistics.

    Metrics: 'Logical Reads Per Sec', 'Physical Reads Per Sec' and
    'Buffer Cache Hit Ratio' (100 * (1 - physical / logical reads)).  Rows
    are summed per snapshot and instance first, then joined to the calendar
    for the interval bounds and length.
    """
    seg = segment_deltas.dropDuplicates(["instance_number", "obj_no", "snap_id"]).groupBy(
        "snap_id", "instance_number").agg(F.sum("logical_reads_delta").alias("lr"),
                                          F.sum("physical_reads_delta").alias("pr"))
    cal = snap_calendar.select("snap_id", "instance_number", F.col("begin_interval_time").alias("begin_time"),
                               F.col("end_interval_time").alias("end_time")).dropDuplicates(
        ["snap_id", "instance_number"])
    j = seg.join(cal, ["snap_id", "instance_number"], "inner")
    secs = F.try_divide(F.unix_micros(F.col("end_time").cast("timestamp"))
                        - F.unix_micros(F.col("begin_time").cast("timestamp")), F.lit(1_000_000.0))
    metrics = F.array(
        F.struct(F.lit("Logical Reads Per Sec").alias("metric_name"),
                 F.try_divide(F.col("lr").cast("double"), secs).alias("average")),
        F.struct(F.lit("Physical Reads Per Sec").alias("metric_name"),
                 F.try_divide(F.col("pr").cast("double"), secs).alias("average")),
        F.struct(F.lit("Buffer Cache Hit Ratio").alias("metric_name"),
                 (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("pr").cast("double"), F.col("lr"))))
                 .alias("average")))
    return j.select("begin_time", "end_time", "instance_number", F.explode(metrics).alias("m")).select(
        "begin_time", "end_time", "instance_number", "m.metric_name", "m.average")


def events_from_histogram(wait_histogram: DataFrame) -> DataFrame:
    """System-event totals from per-snapshot differences of the wait histogram.

    Per event and class: waits is the sum of count deltas; time waited is
    estimated from each bucket's upper bound, so it is an upper estimate;
    ``average_wait`` is time over waits in ms.  Histograms hold foreground
    waits only, so the time is also the foreground time.
    """
    classes = wait_histogram.groupBy("event_name").agg(F.max("wait_class").alias("wait_class"))
    d = histogram_deltas(wait_histogram).groupBy("event_name").agg(
        F.sum("n").alias("total_waits"), F.sum(F.col("n") * F.col("wait_time_milli")).alias("time_ms"))
    return d.join(classes, "event_name", "left").select(
        F.col("event_name").alias("event"), "wait_class", "total_waits",
        F.try_divide(F.col("time_ms").cast("double"), F.col("total_waits")).alias("average_wait"),
        F.col("time_ms").alias("time_waited_fg"))


def wait_event_share(system_events: DataFrame, exclude_classes: Sequence[str] = IDLE_CLASSES) -> DataFrame:
    """Each event's class, mean wait and percent of foreground wait time.

    The total is taken after dropping the excluded classes and events whose
    mean wait is not positive, as a window over the per-event rows (a
    result bounded by the number of wait events).
    """
    kept = system_events.where(~F.col("wait_class").isin(list(exclude_classes))
                               & (F.col("average_wait") > 0))
    total = total_over(F.sum("time_waited_fg"))
    return kept.select(
        "event", "wait_class", "average_wait", "time_waited_fg",
        round_ratio(F.col("time_waited_fg") * F.lit(100), total, 2).alias("pct"),
    ).orderBy(F.col("time_waited_fg").desc_nulls_last(), "event")


def storage_thread_history(storage_threads: DataFrame) -> DataFrame:
    """Storage-server thread samples that carry a real statement id, newest first."""
    return (storage_threads.where(F.length(trim_blanks("sql_id")) > 1)
            .orderBy(F.col("snapshot_time").desc()))
