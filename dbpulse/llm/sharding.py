"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.tables import running_totals, saved

#: Bytes that a row takes beside its text.
ROW_BYTES = 16


def _digest(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))


def shard_rows(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row, in shards of nearly equal bytes.

    Documents in order of id (null first, repeated ids by checksum) are cut
    where the running total of sizes passes equal parts of the whole, so each
    shard is a range of ids and misses its part by at most one document.  A
    document larger than a part can leave a shard empty.  Slots number a
    shard's rows from 0.  A null text has no checksum and only the fixed
    bytes of a row.
    """
    rows = saved(_digest(docs), "sizes").withColumn("tie", F.monotonically_increasing_id())
    placed = saved(running_totals(rows, ["doc_id", "text_crc32", "tie"], "size"), "running_totals")
    total = placed.agg(F.max(F.col("start") + F.col("size"))).first()[0] or 1
    middle = F.col("start") + F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard",
                                              (F.col("row") - F.col("first")).alias("slot"))


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with column shard, cut as in ``shard_rows``.

    Only the first key of each shard is looked up, so texts aren't moved.
    Rows equal in id and text stay together in the shard where the first of
    them falls.  A column named shard is replaced.
    """
    key = F.struct(F.col("doc_id"), F.col("text_crc32"))
    cuts = sorted(shard_rows(docs, shards).groupBy("shard").agg(F.min(key).alias("key")).collect())
    text_key = F.struct(F.col("doc_id"), F.crc32(F.col("text").cast("string").cast("binary")).alias("text_crc32"))
    keyed = docs.withColumn("shard", text_key)
    shard: Column = F.lit(cuts[0]["shard"] if cuts else 0)
    for cut in cuts[1:]:
        start = F.struct(*[F.lit(v).cast(t) for v, t in zip(cut["key"], (docs.schema["doc_id"].dataType, "long"))])
        shard = F.when(F.col("shard") >= start, cut["shard"]).otherwise(shard)
    return keyed.withColumn("shard", shard)
