"""Live activity per statement and plan in tumbling event-time windows.

The stream follows activity samples as files arrive and keeps the open
windows as state.  A window is written once, when the watermark (the latest
sample time less the allowed lateness) has passed its end; rows that come
later than that are dropped, so the lateness must cover how far out of order
files arrive.  State and output are checkpointed: a restart neither repeats
nor loses a window.

Time stands still when samples stop.  ``close_windows`` moves it on with a
tick, a row in a folder of its own that the stream follows as well.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dbpulse.operators.common import distinct_samples, statement_text
from dbpulse.sources.schemas import KEYS, SCHEMAS

_GROUP = ["sql_id", "sql_plan_hash_value"]
_COLUMNS = ["window_start", "window_end", "sql_id", "sql_plan_hash_value", "samples", "load",
            "first_exec_start", "last_sample_time", "client_id", "program", "module"]
_READ = ["sample_time", *_GROUP, "sql_exec_start", "client_id", "program", "module"]
_TICK = "sample_time timestamp_ntz"


def _windows(samples: DataFrame, window: str, divisor: float, counted: Column | None = None) -> DataFrame:
    n = F.count("*") if counted is None else F.count_if(counted)
    return _flatten(samples.groupBy(F.window("event_ts", window).alias("window"), *_GROUP).agg(
        n.alias("samples"), (n / F.lit(float(divisor))).alias("load"),
        F.min("sql_exec_start").alias("first_exec_start"), F.max("sample_time").alias("last_sample_time"),
        *[F.max(c).alias(c) for c in ("client_id", "program", "module")]))


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        *[c for c in _COLUMNS[2:]])


def batch_activity_windows(samples: DataFrame, window: str = "1 hour", divisor: float = 5) -> DataFrame:
    """The same grouping computed in batch over a static sample DataFrame."""
    rows = distinct_samples(samples, _READ)
    return _windows(rows.withColumn("event_ts", F.col("sample_time").cast("timestamp")), window, divisor)


def read_sample_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity samples arriving as Parquet files in ``source_dir``, under the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["session_samples"]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def close_windows(spark: SparkSession, clock_dir: str, until: datetime, lateness: str = "1 day") -> None:
    """Let a stream with this clock folder and lateness write all windows that end by ``until``, without more samples."""
    tick = spark.range(1).select((F.lit(until).cast("timestamp_ntz") + F.expr(f"interval {lateness}")).alias("sample_time"))
    tick.write.mode("append").parquet(clock_dir)


def start_activity_stream(spark: SparkSession, source_dir: str, sql_texts: DataFrame, sink_dir: str,
                          checkpoint_dir: str, clock_dir: str, file_pattern: str = "*.parquet",
                          window: str = "1 hour", divisor: float = 5, lateness: str = "1 day",
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the activity stream; windows are appended with their statement text once they are closed."""
    spark.createDataFrame([], _TICK).write.mode("ignore").parquet(clock_dir)
    ticks = spark.readStream.schema(_TICK).parquet(clock_dir).withColumn("tick", F.lit(True))
    stream = read_sample_stream(spark, source_dir, file_pattern, max_files_per_trigger).select(
        *KEYS["session_samples"], *_READ, F.lit(False).alias("tick"))
    rows = stream.unionByName(ticks, allowMissingColumns=True)
    # Every sample is shuffled to find repeats, so its time travels once, as event_ts, and is cast back afterwards.
    rows = rows.withColumn("event_ts", F.col("sample_time").cast("timestamp")).drop("sample_time")
    distinct = rows.withWatermark("event_ts", lateness).dropDuplicates([*KEYS["session_samples"], "event_ts", "tick"])
    distinct = distinct.withColumn("sample_time", F.col("event_ts").cast("timestamp_ntz"))
    closed = _windows(distinct, window, divisor, ~F.col("tick")).where("samples > 0")
    out = closed.join(statement_text(sql_texts), "sql_id", "left").select(*_COLUMNS, "sql_text")
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.format("parquet").start(sink_dir)


ACTIVITY_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, sql_id string, "
    "sql_plan_hash_value bigint, samples bigint, load double, first_exec_start timestamp_ntz, "
    "last_sample_time timestamp_ntz, client_id string, program string, module string, "
    "sql_text string")


def read_activity(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All windows closed so far."""
    try:
        df = spark.read.schema(ACTIVITY_SCHEMA).parquet(sink_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    return df.select(*_COLUMNS, "sql_text")
