"""Joins on time: periods that overlap, and the version in force at a moment.

Neither compares every row with every other: overlapping periods meet in the
hours that they share, and versions are looked up in one sorted pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_HOUR = 3_600_000_000


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def shared_time(periods: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """``periods`` joined to the ``facts`` they overlap, with column share: the part of the fact's time that is shared.

    Both have begin_time and end_time; facts are short (minutes or hours)
    and their other columns are named unlike those of ``periods``.  A pair
    shows up once for every hour that it shares, each with that hour's share,
    so sums of a fact's figures times share are right.  Periods are cut to
    the time that facts cover, which bounds their number of hours.
    """
    first, last = facts.select(F.min(_micros("begin_time"))).scalar(), facts.select(F.max(_micros("end_time"))).scalar()

    def by_hour(df: DataFrame, begin: Column, end: Column, prefix: str) -> DataFrame:
        timed = df.withColumns({f"{prefix}_begin": begin, f"{prefix}_end": end}).where(f"{prefix}_begin < {prefix}_end")
        hours = F.sequence(F.floor(F.col(f"{prefix}_begin") / _HOUR), F.floor((F.col(f"{prefix}_end") - 1) / _HOUR))
        return timed.withColumn("hour", F.explode(hours))

    spans = by_hour(periods, F.greatest(_micros("begin_time"), first), F.least(_micros("end_time"), last), "span")
    parts = by_hour(facts, _micros("begin_time"), _micros("end_time"), "fact").drop("begin_time", "end_time")
    shared = F.least("span_end", "fact_end", (F.col("hour") + 1) * _HOUR) - F.greatest(
        "span_begin", "fact_begin", F.col("hour") * _HOUR)
    return spans.join(parts, [*on, "hour"]).withColumn("share", shared / (F.col("fact_end") - F.col("fact_begin"))).where(
        "share > 0").drop("hour", "span_begin", "span_end", "fact_begin", "fact_end")


def in_force(moments: DataFrame, versions: DataFrame, on: Sequence[str], at: str, since: str) -> DataFrame:
    """``moments`` with column version: the newest of ``versions`` whose ``since`` isn't after the moment's ``at``.

    version is a struct of all columns of ``versions`` but the keys, null for
    moments before the first one.  Both tables are sorted together by key
    and time, a version ahead of a moment at the same time.
    """
    values = [c for c in versions.columns if c not in on]
    known = versions.select(*on, F.col(since).alias("_at"), F.struct(*values).alias("version"),
                            F.lit(None).cast(moments.select(F.struct("*")).schema[0].dataType).alias("_moment"))
    asked = moments.select(*on, F.col(at).alias("_at"), F.lit(None).cast(known.schema["version"].dataType).alias("version"),
                           F.struct("*").alias("_moment"))
    order = Window.partitionBy(*on).orderBy("_at", F.col("_moment").isNotNull(), *[F.col("version").getField(v) for v in values])
    newest = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return known.unionByName(asked).withColumn("version", newest).where("_moment is not null").select("_moment.*", "version")
