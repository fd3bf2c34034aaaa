"""Scanning telemetry tables under their declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.sources.schemas import SCHEMAS


def _path(base_dir: str, name: str, fmt: str) -> str:
    candidate = os.path.join(base_dir, f"{name}.{fmt}")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast the declared columns to their declared types; extra columns pass through."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Scan one telemetry table from ``base_dir``.

    Parquet is read with its own footer schema and then conformed, so
    column pruning and filter pushdown reach the scan.  CSV and JSON are
    read with the declared schema (no inference).
    """
    path = _path(base_dir, name, fmt)
    reader = spark.read.options(**options)
    if fmt == "parquet":
        df = reader.parquet(path)
    else:
        schema = SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            df = reader.option("header", options.get("header", "true")).csv(path)
        else:
            df = reader.format(fmt).load(path)
    return conform(df, name)


class Telemetry:
    """Lazy accessor for the telemetry tables stored under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, self.fmt)

    @cached_property
    def session_samples(self) -> DataFrame:
        return self.table("session_samples")

    @cached_property
    def snap_calendar(self) -> DataFrame:
        return self.table("snap_calendar")

    @cached_property
    def sqlstat_deltas(self) -> DataFrame:
        return self.table("sqlstat_deltas")

    @cached_property
    def sql_texts(self) -> DataFrame:
        return self.table("sql_texts")

    @cached_property
    def plan_lines(self) -> DataFrame:
        return self.table("plan_lines")

    @cached_property
    def bind_captures(self) -> DataFrame:
        return self.table("bind_captures")

    @cached_property
    def undo_intervals(self) -> DataFrame:
        return self.table("undo_intervals")

    @cached_property
    def segment_deltas(self) -> DataFrame:
        return self.table("segment_deltas")

    @cached_property
    def wait_histogram(self) -> DataFrame:
        return self.table("wait_histogram")

    @cached_property
    def mod_captures(self) -> DataFrame:
        return self.table("mod_captures")

    @cached_property
    def db_objects(self) -> DataFrame:
        return self.table("db_objects")

    @cached_property
    def live_sessions(self) -> DataFrame:
        return self.table("live_sessions")

    @cached_property
    def session_details(self) -> DataFrame:
        return self.table("session_details")

    @cached_property
    def cursors(self) -> DataFrame:
        return self.table("cursors")

    @cached_property
    def table_stats_history(self) -> DataFrame:
        return self.table("table_stats_history")

    @cached_property
    def file_space(self) -> DataFrame:
        return self.table("file_space")
