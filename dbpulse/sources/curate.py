"""Curating exported telemetry into clean, day-partitioned tables.

Loading normalises blank text to NULL, drops exact repeated rows, sends
rows that miss a key column, or hold a value that can't be read as its
column's type, to a quarantine table with the reason, and
writes the curated rows partitioned by day.  Each load run is identified by
the files it read (path, size and modification time), takes only rows that
no other load has written, and replaces exactly its own partitions.  So
loading the same files again, resuming a load that stopped, or loading a
folder that has grown never writes a row twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.functions.expressions import blank_to_null
from dbpulse.sources.schemas import DAY_COLUMN, REQUIRED, SCHEMAS
from dbpulse.sources.tables import conform

QUARANTINE_REASON = "reason"

#: The text of a CSV or JSON row that couldn't be read under the declared schema; NULL for all others.
RAW = "raw_text"


def normalise(df: DataFrame) -> DataFrame:
    """Empty or all-blank strings become NULL; every other value is kept unchanged."""
    return df.select(*[
        blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in df.schema.fields])


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(curated rows, quarantined rows with a reason) for one telemetry table.

    A row is invalid when any required column is NULL, the reason naming
    the missing columns, or when it has a ``raw_text``, as unreadable rows
    do.  Curated rows are distinct after normalisation.
    """
    if RAW not in df.columns:
        df = df.withColumn(RAW, F.lit(None).cast("string"))
    required = REQUIRED.get(table, [])
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    reason = F.when(F.col(RAW).isNotNull(), F.lit("unreadable value")).when(
        missing != F.lit(""), F.concat(F.lit("missing "), missing))
    marked = normalise(df).withColumn(QUARANTINE_REASON, reason)
    curated = marked.where(F.col(QUARANTINE_REASON).isNull()).drop(QUARANTINE_REASON, RAW).distinct()
    quarantine = marked.where(F.col(QUARANTINE_REASON).isNotNull())
    return curated, quarantine


def load_id(df: DataFrame) -> str:
    """A stable id of the files a DataFrame reads (path, size, modification time)."""
    files = (df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"),
                       F.col("_metadata.file_modification_time").cast("string").alias("m"))
             .distinct().orderBy("p").collect())
    digest = hashlib.sha256("|".join(f"{r.p}:{r.s}:{r.m}" for r in files).encode()).hexdigest()
    return digest[:16]


def _other_loads(spark: SparkSession, path: str, schema: T.StructType, run: str) -> DataFrame:
    """Rows that loads other than ``run`` have written (none before the first load)."""
    try:
        found = spark.read.schema(T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return found.where(F.col("load_id") != run).select(*schema.names)


def _replace_load(rows: DataFrame, run: str, path: str, partitions: list[str]) -> None:
    """Write one load's partitions; a day's rows go to few files, more for days with more rows."""
    (rows.withColumn("load_id", F.lit(run)).hint("rebalance", *partitions[:-1]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def load_table(spark: SparkSession, input_path: str, output_dir: str, table: str = "session_samples",
               fmt: str = "parquet") -> tuple[str, str]:
    """Curate one exported table into ``output_dir/<table>`` and its quarantine.

    Returns the paths of the curated and quarantine tables.  The export is
    read with the declared schema; the file listing that names the load is
    one small distinct over file metadata.
    """
    if fmt == "parquet":
        raw = spark.read.schema(SCHEMAS[table]).parquet(input_path)
    else:  # without column pruning, so that a row is unreadable however few of its columns a step needs
        raw = spark.read.schema(T.StructType([*SCHEMAS[table].fields, T.StructField(RAW, T.StringType())])).options(
            header=True, columnNameOfCorruptRecord=RAW, columnPruning=False).format(fmt).load(input_path)
    run = load_id(raw)
    curated, quarantine = split_valid(conform(raw, table), table)
    day_col = DAY_COLUMN.get(table)
    day = F.to_date(F.col(day_col)) if day_col else F.lit(None).cast("date")
    curated_path = f"{output_dir}/{table}"
    quarantine_path = f"{output_dir}/{table}_quarantine"
    curated = curated.withColumn("day", day)
    days = curated.select("day").distinct()
    written = _other_loads(spark, curated_path, curated.schema, run).join(days, "day", "left_semi")
    _replace_load(curated.subtract(written.select(*curated.columns)), run, curated_path, ["day", "load_id"])
    known = _other_loads(spark, quarantine_path, quarantine.schema, run)
    _replace_load(quarantine.exceptAll(known), run, quarantine_path, ["load_id"])
    return curated_path, quarantine_path


def read_curated(spark: SparkSession, curated_path: str, table: str = "session_samples",
                 days: tuple | None = None) -> DataFrame:
    """The curated table under its declared schema, without the load bookkeeping columns.

    ``days`` = (first, last), inclusive dates, prunes whole day partitions
    at listing time; reports still apply their exact time bounds.
    """
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("day", T.DateType()), T.StructField("load_id", T.StringType())])
    df = spark.read.schema(schema).parquet(curated_path)
    if days is not None:
        first, last = days
        if first is not None:
            df = df.where(F.col("day") >= F.lit(str(first)).cast("date"))
        if last is not None:
            df = df.where(F.col("day") <= F.lit(str(last)).cast("date"))
    return df.drop("day", "load_id")


def read_quarantine(spark: SparkSession, quarantine_path: str, table: str = "session_samples") -> DataFrame:
    """Quarantined rows with their reason and, if they couldn't be read, their text (empty when every row was valid)."""
    schema = T.StructType([*SCHEMAS[table].fields, *[T.StructField(c, T.StringType()) for c in (
        RAW, QUARANTINE_REASON, "load_id")]])
    try:
        return spark.read.schema(schema).parquet(quarantine_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def load_all(spark: SparkSession, export_dir: str, output_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Curate every telemetry table found in ``export_dir``; returns curated paths by table.

    Each table is its own load (and its own Spark job), so one failing
    table can be re-run alone without touching the others.
    """
    done = {}
    for table in SCHEMAS:
        path = os.path.join(export_dir, f"{table}.{fmt}")
        if "://" in export_dir or os.path.exists(path):
            done[table], _ = load_table(spark, path, output_dir, table, fmt)
    return done
