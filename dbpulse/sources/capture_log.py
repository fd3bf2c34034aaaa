"""The change-counter capture log: the one table sink of the workload reports.

A batch is written to a folder of its own attempt and counts only once its
commit record is there.  Batches are known by their rows, so one that is
delivered again finds its record and adds nothing, and of two attempts at one
batch that overlap, readers take one.  Writers never read the log's rows and
need no order or lock among themselves.  Rows that several batches hold are
shown once; two captures of one table at one instant that differ in any
counter are both kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.sources.schemas import SCHEMAS

CAPTURE_COLUMNS = [f.name for f in SCHEMAS["mod_captures"].fields]

_ATTEMPT = T.StructType([T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of the log, empty before anything was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, log_dir: str) -> DataFrame:
    """batch and attempt of every commit record."""
    return _stored(spark, f"{log_dir}/commits", T.StructType([T.StructField("id", T.LongType()), *_ATTEMPT.fields])).drop("id")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rows of the committed batches with their capture_day, each from one attempt; batches may share rows."""
    rows = _stored(spark, f"{log_dir}/rows", T.StructType(
        [*SCHEMAS["mod_captures"].fields, *_ATTEMPT.fields, T.StructField("capture_day", T.DateType())]))
    chosen = commits(spark, log_dir).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def select_tables(captures: DataFrame, tables: Sequence[tuple[str, str]] | None) -> DataFrame:
    """Restrict captures to (owner, name) pairs, compared exactly."""
    if tables is None:
        return captures
    cond = F.lit(False)
    for owner, name in tables:
        cond = cond | ((F.col("table_owner") == owner) & (F.col("table_name") == name))
    return captures.where(cond)


def batch_id(rows: DataFrame) -> str | None:
    """A batch's identity: number and checksums of its rows, in any order; None without rows."""
    row_hash = F.xxhash64(*CAPTURE_COLUMNS)
    n, both, total = rows.agg(F.count("*"), F.bit_xor(row_hash), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return f"{n}_{both % 2**64:016x}_{int(total) % 2**64:016x}" if n else None


def append_captures(spark: SparkSession, batch: DataFrame, log_dir: str,
                    tables: Sequence[tuple[str, str]] | None = None) -> None:
    """Append one batch of captures to the log, unless it was appended before."""
    rows = select_tables(batch.select(*CAPTURE_COLUMNS), tables)
    name = batch_id(rows)
    if name is None or not commits(spark, log_dir).where(F.col("batch") == name).isEmpty():
        return
    write_attempt(spark, rows, log_dir, name)


def write_attempt(spark: SparkSession, rows: DataFrame, log_dir: str, name: str) -> None:
    """Write one attempt at a batch, then its commit record."""
    attempt = uuid.uuid4().hex
    (rows.distinct().withColumn("capture_day", F.to_date("capture_time")).write.partitionBy("capture_day")
     .parquet(f"{log_dir}/rows/batch={name}/attempt={attempt}"))
    # In a folder of its own as well, because jobs that append to one folder at once disturb each other.
    spark.range(1).coalesce(1).write.parquet(f"{log_dir}/commits/batch={name}/attempt={attempt}")


def capture_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The capture log as delivered, one row per distinct capture."""
    return read_log(spark, log_dir).select(*CAPTURE_COLUMNS).distinct()


def backfill_log(spark: SparkSession, captures: DataFrame, log_dir: str,
                 tables: Sequence[tuple[str, str]] | None = None, parallel: int = 4) -> DataFrame:
    """Replay historical captures into the log in batches of one capture day, several at a time.

    The day list is one small distinct; each day is an independent append,
    so a backfill that stops can simply be run again.
    """
    days = [r[0] for r in captures.select(F.to_date("capture_time").alias("d")).distinct().collect()]

    def append(day: date) -> None:
        # A range of times, unlike a computed day, is pushed down to the scan.
        start = F.lit(day).cast("timestamp_ntz")
        within = (F.col("capture_time") >= start) & (F.col("capture_time") < start + F.expr("interval 1 day"))
        append_captures(spark, captures.where(within), log_dir, tables)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(append, days))
    return capture_log(spark, log_dir)
