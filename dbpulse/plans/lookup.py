"""Lookups by physical address and statement-text resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.functions.expressions import trim_blanks

#: Blocks of 4096 row marks, some 700 bytes each, that are sent to every executor; with more, Spark picks the join.
BROADCAST_BLOCKS = 200_000


def with_address(df: DataFrame) -> DataFrame:
    """Add each row's physical address: the file it is stored in and its position there."""
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.row_index").alias("row_index"))


def _block(row: Column) -> Column:
    return F.shiftright(row, 12)


def _word(row: Column) -> Column:
    """Which of its block's 64 longs holds a row's mark."""
    return F.shiftright(row, 6).bitwiseAND(F.lit(63)).cast("int")


def _bit(row: Column) -> Column:
    return row.bitwiseAND(F.lit(63)).cast("int")


def rows_at(spark: SparkSession, path: str, addresses: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Fetch the rows of a stored table at the given (file_path, row_index) addresses.

    Only files that hold an address are opened: their names, at most as many
    as the table has files, filter the file listing.  The addresses are packed
    into one bit for each row of the file, so that they are small enough to go
    to where the table is read, and its rows needn't be shuffled to meet them.
    """
    wanted = addresses.select("file_path", F.col("row_index").cast("long").alias("row_index")).where(
        "file_path is not null and row_index >= 0")
    row = F.col("row_index")
    wanted = wanted.select("file_path", _block(row).alias("block"), _word(row).alias("word"), _bit(row).alias("bit"))
    files = wanted.select("file_path", "block").distinct().groupBy("file_path").count().collect()

    words = wanted.groupBy("file_path", "block", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    blocks = words.groupBy("file_path", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    marks = blocks.select("file_path", "block", F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("bits", i), F.lit(0))).alias("marks"))
    if sum(f["count"] for f in files) <= BROADCAST_BLOCKS:
        marks = F.broadcast(marks)

    table = with_address(spark.read.format(fmt).load(path)).where(F.col("file_path").isin([f.file_path for f in files]))
    row = table["row_index"]
    found = table.join(marks, (table["file_path"] == marks["file_path"]) & (_block(row) == marks["block"]))
    marked = F.getbit(F.get(marks["marks"], _word(row)), _bit(row)) == 1
    return found.where(marked).select(*[table[c] for c in table.columns])


def resolve_sql_text(archive_texts: DataFrame, cursors: DataFrame | None = None,
                     sql_ids: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """One text per statement: archived text, else text from the live cursor cache.

    Both sides are reduced to one row per statement before a full outer
    join; ``source`` says where the text came from.  With ``sql_ids`` only
    those statements are resolved (and unresolved ones keep a NULL text).
    """
    hist = archive_texts.select("sql_id", F.col("sql_text").alias("h_text"))
    if cursors is not None:
        cur = cursors.groupBy("sql_id").agg(F.max("sql_text").alias("c_text"))
        both = hist.join(cur, "sql_id", "full")
    else:
        both = hist.withColumn("c_text", F.lit(None).cast("string"))
    out = both.select(
        "sql_id", F.coalesce("h_text", "c_text").alias("sql_text"),
        F.when(F.col("h_text").isNotNull(), F.lit("history"))
        .when(F.col("c_text").isNotNull(), F.lit("cursor")).alias("source"))
    if sql_ids is None:
        return out
    ids = sql_ids if isinstance(sql_ids, DataFrame) else archive_texts.sparkSession.createDataFrame(
        [(s,) for s in sql_ids], "sql_id string")
    return ids.select("sql_id").distinct().join(out, "sql_id", "left").select(
        "sql_id", trim_blanks("sql_text").alias("sql_text"), "source")
