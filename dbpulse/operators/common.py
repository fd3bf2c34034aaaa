"""Steps shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.expressions import in_period, text_prefix, trimmed_prefix
from dbpulse.sources.schemas import KEYS

SAMPLE_KEY = KEYS["session_samples"]
STATS_KEY = KEYS["sqlstat_deltas"]

GIB = float(1024 ** 3)
MIB = float(1024 ** 2)


def distinct_samples(samples: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Prune activity samples to ``columns``, filter, and drop exact repeated rows.

    Rows that agree on the sample key are copies, so after pruning to the
    key plus ``columns`` a plain ``distinct()`` removes exactly the repeats.
    It is a hash aggregate on the pruned columns; keeping the first value of
    each string column per key instead would force a sort-based aggregate.
    Filters are applied first so they reach the Parquet scan and shrink the
    shuffle.
    """
    cols = list(dict.fromkeys(list(SAMPLE_KEY) + list(columns)))
    df = samples
    if where is not None:
        df = df.where(where)
    return df.select(*cols).distinct()


def calendar_stats(stats: DataFrame, calendar: DataFrame, columns: Sequence[str],
                   period: Sequence | None = None, where: Column | None = None) -> DataFrame:
    """Distinct statement-statistics rows stamped with their snapshot's interval start.

    The calendar (one row per snapshot and instance, bounded by time, not by
    data volume) is filtered first; Spark broadcasts it when its measured
    size is under the broadcast threshold.  The join filters the facts
    before the de-duplication shuffle.
    """
    cal = calendar.select("snap_id", "instance_number", "begin_interval_time")
    cal = cal.where(in_period("begin_interval_time", period))
    if where is not None:
        cal = cal.where(where)
    cal = cal.dropDuplicates(["snap_id", "instance_number"])
    cols = list(dict.fromkeys(list(STATS_KEY) + list(columns)))
    return stats.select(*cols).join(cal, ["snap_id", "instance_number"], "inner").distinct()


def statement_text(texts: DataFrame, length: int | None = None, name: str = "sql_text",
                   trim_first: bool = False) -> DataFrame:
    """One text per statement: its first ``length`` characters, outer blanks trimmed before or after the cut.

    With ``length=None`` the text is returned as stored.  The text table
    holds one row per statement, so no de-duplication (which would force a
    sort-based aggregate over wide strings) is needed.
    """
    cut = trimmed_prefix if trim_first else text_prefix
    text = F.col("sql_text") if length is None else cut("sql_text", length)
    return texts.select("sql_id", text.alias(name))


def with_text(df: DataFrame, texts: DataFrame, length: int | None = None, trim_first: bool = False) -> DataFrame:
    """Left-join statement text onto an already aggregated result (text always joins last)."""
    return df.join(statement_text(texts, length, trim_first=trim_first), "sql_id", "left")


def top_with_text(top: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Left-join text onto a result of a fixed few rows.

    The few statement ids are sent to the scan of the texts, so that table
    is filtered where it lies and never shuffled.
    """
    wanted = texts.join(F.broadcast(top.select("sql_id")), "sql_id", "left_semi")
    return with_text(top, wanted, length, trim_first=True)


def latest_time(df: DataFrame, column: str) -> Column:
    """The maximum of a time column as an uncorrelated scalar subquery."""
    return df.select(F.max(column)).scalar()


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                    bucket: Column) -> DataFrame:
    """Each row's previous row within ``keys`` (ordered by ``order``), split into time buckets.

    Adds ``has_prev`` and ``prev_<v>`` for every value column.  A plain
    window over ``keys`` would send one key's whole history to one task;
    here rows are windowed per (key, bucket) in parallel, and the first row
    of a bucket takes the last row of the key's previous non-empty bucket
    from a per-bucket summary (one row per key and bucket, so even a key
    holding a large share of the data contributes only its bucket count).
    """
    keys, order, values = list(keys), list(order), list(values)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w))
    for v in values:
        b = b.withColumn(f"_lag_{v}", F.lag(v).over(w))
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    j = b.join(last, keys + ["_bucket"], "left")
    first_in_bucket = F.col("_rn") == 1
    out = j.withColumn("has_prev", ~first_in_bucket | F.col("_carry").isNotNull())
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(first_in_bucket, F.col("_carry").getField(v))
                             .otherwise(F.col(f"_lag_{v}")))
    return out.drop("_bucket", "_rn", "_carry", *[f"_lag_{v}" for v in values])


def total_over(result: Column) -> Column:
    """A total over the whole (already aggregated, small) result, repeated on every row.

    An unpartitioned window gathers the result in one task, so this is only
    used on results bounded by a catalog dimension (one row per statement,
    event, tablespace or live session), never on facts.  Unlike a scalar
    subquery it does not evaluate the result's plan a second time.
    """
    return result.over(Window.partitionBy())
