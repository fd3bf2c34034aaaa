"""Intermediate tables in the shared checkpoint folder, and running totals over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dbpulse.session import job_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps start from the written rows, so a lost executor costs no
    more than the tasks it was running, and values drawn from partition
    numbers or hashes stay what they were.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[str], size: str) -> DataFrame:
    """``df`` with row (rows before) and start (sum of ``size`` before) in the given order.

    Rows are dealt into ranges of the order; only each range's count and sum
    are added up across ranges, and every range numbers its own rows.  Rows
    equal in ``order`` may land in either order.
    """
    ranges = saved(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").agg(F.count("*").alias("n"), F.sum(size).alias("total")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("size_before"))
    own = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(offsets, "range").select(
        *df.columns,
        (F.count("*").over(own) - 1 + F.col("rows_before")).alias("row"),
        (F.sum(size).over(own) - F.col(size) + F.col("size_before")).alias("start"))
