"""Lines that repeat across documents, word for word or with a few characters edited."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.buckets import Roots, runs, tiled
from dbpulse.llm.components import components
from dbpulse.llm.tables import saved

#: Lines that are compared in one piece; larger buckets are cut into tiles of this size.
TILE = 256

#: Distinct lines remembered by a task so that their keys are made once.
_REMEMBERED = 1 << 20


def _segments(length: int, count: int) -> list[tuple[int, int]]:
    """Start and length of nearly equal segments, shorter ones first."""
    short, longer = divmod(length, count)
    sizes = [short + (i >= count - longer) for i in range(count)]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def segment_keys(line: str, max_edits: int) -> set[int]:
    """Hashes that two lines have in common if at most ``max_edits`` characters are inserted, deleted or replaced.

    A line is filed under its max_edits + 1 segments, one of which such edits
    leave whole.  Against lines up to max_edits shorter, it also looks up its
    own substrings as long as their segments, where the whole one can have
    moved, given the edits before and after it.
    """
    keys, count = set(), max_edits + 1
    for less in range(min(max_edits, len(line) - 1) + 1):
        length = len(line) - less
        for i, (start, size) in enumerate(_segments(length, count)):
            low = max(start - i, start + less - (max_edits - i), 0)
            high = min(start + i, start + less + max_edits - i, len(line) - size)
            keys.update(xxhash.xxh64_intdigest(f"{length} {i} {line[at:at + size]}", 0) - (1 << 63)
                        for at in range(low, high + 1))
    return keys


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits turn one line into the other.

    Equal ends are cut off first.  Then one bit vector per number of edits
    holds the diagonals of the edit table that can still be reached; a
    position further on updates a whole vector, which is only as wide as the
    band of 2 * most + 1 diagonals.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most:
        return False
    start = _equal_start(a, b)
    a, b = a[start:], b[start:]
    end = _equal_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if max(len(a), len(b)) <= most:
        return True
    # Bit d of a vector stands for b being d - most characters ahead of a.
    band = (1 << (2 * most + 1)) - 1
    reach = [((1 << (edits + 1)) - 1) << most for edits in range(most + 1)]
    padded = "\0" * most + b + "\0" * (most + 1)
    for at, letter in enumerate(a):
        equal = sum((padded[at + d] == letter and 0 <= at + d - most < len(b)) << d for d in range(2 * most + 1))
        before = 0
        after = []
        for edits, old in enumerate(reach):
            new = old & equal
            if edits:
                # Replaced in both, or left out of a (which puts b one further behind), or put into b.
                new |= before | before >> 1
                new |= after[-1] << 1
            after.append(new & band)
            before = old
        reach = after
        if not reach[-1]:
            return False
    return bool(reach[-1] >> (len(b) - len(a) + most) & 1)


def _equal_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _line_rows(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "text"))
    return lines.where(F.col("text").rlike(r"(?U)\S"))


def allowed_edits(a: str, b: str, max_edits: int, per_edit: int) -> int:
    """Edits that two lines may differ by: one for every ``per_edit`` characters of the shorter, at most ``max_edits``."""
    return min(max_edits, min(len(a), len(b)) // per_edit)


def line_keys(line: str, max_edits: int, per_edit: int) -> set[int]:
    """Keys that the line has in common with every line that ``allowed_edits`` lets it differ from."""
    keys = set()
    for edits in range(1, max_edits + 1):
        # The shorter of two lines decides; the longer has at most that many characters more.
        if len(line) >= edits * per_edit and (edits == max_edits or len(line) < (edits + 1) * per_edit + edits):
            keys |= segment_keys(line, edits)
    return keys


def _shared_keys(lines: DataFrame, max_edits: int, per_edit: int) -> DataFrame:
    """bucket and id of every distinct line, one row per key."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, ids = [], []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number not in seen:
                    if len(seen) >= _REMEMBERED:
                        seen.clear()
                    seen.add(number)
                    found = line_keys(text, max_edits, per_edit)
                    keys += found
                    ids += [number] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64())], ["bucket", "id"])

    return lines.select(F.xxhash64("text").alias("id"), "text").mapInArrow(work, "bucket long, id long")


def close_lines(lines: DataFrame, max_edits: int, per_edit: int) -> DataFrame:
    """Links a, b between hashes of lines that connect all lines within the edits that their length allows."""
    # Both uses of the keys read the same shuffled rows, so the keys are made once.
    keys = _shared_keys(lines.where(F.length("text") >= per_edit), max_edits, per_edit).repartition("bucket")
    shared = keys.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = saved(keys.join(shared.select("bucket"), "bucket").distinct(), "line_buckets")
    texts = (lines.select(F.xxhash64("text").alias("id"), "text")
             .join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))
    rows = tiled(members, "id", TILE).join(texts, "id")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in runs(batches):
            links = []
            for places in whole.groupby("bucket").indices.values():
                ids, found = whole["id"].to_numpy()[places], whole["text"].to_numpy()[places]
                roots = Roots(len(ids))
                for i in range(len(ids)):
                    for j in range(i):
                        if roots.root(i) != roots.root(j) and within_edits(
                                found[i], found[j], allowed_edits(found[i], found[j], max_edits, per_edit)):
                            roots.join(i, j)
                            links.append((ids[i], ids[j]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (rows.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "id", "text")
            .mapInPandas(link, "a long, b long").distinct())


def repeated_lines(docs: DataFrame, max_edits: int = 2, per_edit: int = 10) -> DataFrame:
    """doc_id, line, kept_doc_id and kept_line of every line that repeats an earlier one.

    Lines count from 0 in their document.  Two lines repeat each other if one
    character is edited for every ``per_edit`` of the shorter line, and at most
    ``max_edits``; below ``per_edit`` characters they must be equal.  Lines that
    can be reached from each other over such steps are one class; its first
    line, by doc_id and place, is kept and all others are listed.  Blank lines
    are left alone, as are null and empty texts.  Rows without an id come first.
    """
    lines = _line_rows(docs)
    places = saved(lines.select("doc_id", "line", F.xxhash64("text").alias("id")), "line_places")
    classes = components(close_lines(lines, max_edits, per_edit))
    first = places.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    named = saved(first.join(classes.withColumnRenamed("node", "id"), "id", "left")
                  .withColumn("component", F.coalesce("component", "id")), "line_classes")
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeats = named.select("id", "component").join(kept, "component").select("id", "kept")
    return places.join(repeats, "id").where(~F.struct("doc_id", "line").eqNullSafe(F.col("kept"))).select(
        "doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))


def without_repeated_lines(docs: DataFrame, max_edits: int = 2, per_edit: int = 10) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` lists; rows that repeat an id share its list."""
    dropped = repeated_lines(docs, max_edits, per_edit).groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    dropped = dropped.select(F.col("doc_id").alias("_of_id"), "_dropped")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept)
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_of_id")), "left").withColumn("text", text).select(
        *docs.columns)
