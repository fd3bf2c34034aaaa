"""SimHash fingerprints of documents and groups of documents with close fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.buckets import Roots, runs, tiled
from dbpulse.llm.components import components
from dbpulse.llm.tables import saved

#: Shingles whose bits are counted at once, which bounds the memory of a very long text.
_SHINGLES_AT_ONCE = 1 << 16

#: Members of a bucket that are compared in one piece; larger buckets are cut into tiles of this size.
TILE = 1024


def fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of a UTF-8 text as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set when more than half of the hashed shingles have it set,
    repeats included.  A text with fewer words than a shingle has itself as
    its only shingle; a text without words has fingerprint zero.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    size = max(1, len(found) - words + 1)
    counts = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_digest, b" ".join
    for start in range(0, size, _SHINGLES_AT_ONCE):
        part = found[start:min(start + _SHINGLES_AT_ONCE, size) + words - 1]
        hashes = b"".join([digest(join(s), 42) for s in zip(*(part[i:] for i in range(words)))]
                          or [digest(join(part), 42)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > size).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, digest (a hash of the text) and fingerprint of every row; a null text counts as an empty one."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            values = pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], values], ["doc_id", "digest", "fingerprint"])

    return docs.select("doc_id", _digest(docs).alias("digest"), F.col("text").cast("string")).mapInArrow(
        work, f"doc_id {kind}, digest long, fingerprint long")


def _digest(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _variants(max_bits: int) -> list[tuple[int, int]]:
    """(mask, wildcard bit) of every key: whole segments, and segments less one bit.

    With max_bits // 2 + 1 segments, max_bits differences leave at least one
    segment with a single difference or none.
    """
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        segment = (1 << high) - (1 << low)
        masks.append((segment, 0))
        masks += [(segment ^ (1 << bit), 1 << bit) for bit in range(low, high)]
    return [(_signed(mask), _signed(bit)) for mask, bit in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one distinct long column, fingerprint.  Fingerprints that
    share a variant key meet in a bucket; there, links that only repeat a
    connection made in the same bucket are left out, so a bucket of n
    members gives fewer than n links and never all its pairs.  Buckets of
    over ``TILE`` members are cut into tiles, and every pair of tiles is
    compared in a group of its own.
    """
    variants = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).cast("long").alias("mask"),
                                  F.lit(b).cast("long").alias("bit"))
                         for i, (m, b) in enumerate(_variants(max_bits))])
    rows = prints.select("fingerprint", F.explode(variants).alias("v")).select(
        F.xxhash64("v.i", F.col("fingerprint").bitwiseAND(F.col("v.mask"))).alias("bucket"),
        F.col("v.bit").alias("bit"), "fingerprint")
    rows = tiled(rows, "fingerprint", TILE)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in runs(batches):
            yield _bucket_links(whole, max_bits)

    return (rows.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(link, "a long, b long").distinct())


def _bucket_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within runs of equal buckets that connect what is close there."""
    keys, bits, prints = (rows[c].to_numpy() for c in ("bucket", "bit", "fingerprint"))
    roots = Roots(len(keys))
    found: list[tuple[int, int]] = []
    at, step = np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        apart = prints[at] ^ prints[at + step]
        close = (np.bitwise_count(apart.view(np.uint64)) <= max_bits) & ((bits[at] == 0) | (apart & bits[at] != 0))
        near = at[close]
        for i in near[roots.parent[near] != roots.parent[near + step]].tolist():
            if roots.join(i, i + step):
                found.append((i, i + step))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": prints[pairs[:, 0]], "b": prints[pairs[:, 1]]})


def _lowest_keys(prints: DataFrame, key: Column, max_bits: int) -> DataFrame:
    """Every distinct fingerprint with the smallest ``key`` of all rows that can be reached from it."""
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct_fingerprints")
    linked = components(close_pairs(distinct.select("fingerprint"), max_bits))
    members = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    return members.join(lowest, "component").select("fingerprint", "lowest")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs``.

    component_id is the smallest doc_id that can be reached over links
    between fingerprints at most ``max_bits`` bits apart, the document's own
    included.  Equal texts have equal fingerprints and meet before the
    search, so a text copied a million times costs as much as one.  Rows
    with a null doc_id keep it; they get the smallest id of their component,
    or null if it has none.  Extra columns are not read.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    return prints.join(_lowest_keys(prints, F.col("doc_id"), max_bits), "fingerprint").select(
        "doc_id", "fingerprint", F.col("lowest").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, the one with the smallest id.

    Different texts under one id are told apart by a hash, so none is lost to
    another's group.  A row without an id stays only where its group has no
    id at all.  Of rows equal in id and text one stays.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    first = saved(_lowest_keys(prints, key, max_bits).select("lowest.doc_id", "lowest.digest").distinct(), "kept")
    again = saved(prints.groupBy("doc_id", "digest").agg(F.count("*").alias("n")).where("n > 1"), "repeated_rows")

    def those_in(keys: DataFrame, how: str, rows: DataFrame = docs) -> DataFrame:
        same = rows["doc_id"].eqNullSafe(keys["doc_id"]) & (_digest(rows) == keys["digest"])
        return rows.join(keys, same, how)

    kept = those_in(first, "left_semi")
    if again.isEmpty():
        return kept
    return those_in(again, "left_anti", kept).unionByName(
        those_in(again, "left_semi", kept).dropDuplicates(["doc_id", "text"]))
