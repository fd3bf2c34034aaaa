"""Mixing sources to target weights by dependent rounding of copy numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.tables import running_totals, saved

#: Documents that are rounded together before what is left goes up the tree.
LEAF = 2048

#: Undecided documents of one source that meet in a node further up the tree.
FAN_IN = 32


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """source, source_size and target: what each source gives to a mix as large as the input.

    ``sizes`` has columns source and size.  Sources in order of code points,
    null last, take the weights in turn.  No target exceeds ``most`` times
    its source; the excess goes to the others by weight until none is above.
    A source without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "last", F.col("source").isNull())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("row") % len(weights) + 1).cast("int"))
    sources = saved(running_totals(totals, ["last", "source"], "source_size").withColumn("weight", weight), "sources")
    # Every source gets level * weight or its limit, whichever is less.  The level only rises, so it ends.
    level, limit = 0.0, most * F.col("source_size")
    while True:
        full = F.col("weight") * level >= limit
        left, shares = sources.agg(F.sum(F.col("source_size") - F.when(full, limit).otherwise(0)),
                                   F.sum(F.when(~full, F.col("weight")))).first()
        if not shares or left / shares <= level * (1 + 1e-12):
            return sources.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))
        level = left / shares


def pivot(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> int:
    """Round ``chances`` in place to 0 or 1 but for one document, whose place is returned.

    Of two undecided documents, one hands words to the other until either is
    taken whole or left out.  The giver is drawn so that every document keeps
    its chance on average, while the words taken in all never change.
    """
    i, words = 0, sizes[0] * chances[0]
    for j in range(1, len(sizes)):
        other = sizes[j] * chances[j]
        gain, loss = min(sizes[i] - words, other), min(words, sizes[j] - other)
        if draws[j] * (gain + loss) < loss:
            done, value = (i, 1) if sizes[i] - words <= other else (j, 0)
        else:
            done, value = (i, 0) if words <= sizes[j] - other else (j, 1)
        words += other - value * sizes[done]
        chances[done] = value
        i = i + j - done if done in (i, j) else i
    chances[i] = min(1.0, max(0.0, words / sizes[i]))
    return i


def _rounding(last: bool, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Round a node's documents source by source, largest first; at the root the last one goes to the nearer side."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source", "size", "doc_id", "digest"], ascending=[True, False, True, True],
                                ignore_index=True)
        draws = np.random.default_rng([seed, int(rows["node"].iloc[0])]).random(len(rows))
        sizes, chances = rows["size"].to_numpy(float) * rows["repeats"].to_numpy(), rows["chance"].to_numpy(float).copy()
        undecided = np.zeros(len(rows), bool)
        for places in rows.groupby("source", dropna=False).indices.values():
            part = chances[places]
            rest = places[pivot(sizes[places], part, draws[places])]
            chances[places] = part
            if last:
                chances[rest] = float(chances[rest] >= 0.5)
            undecided[rest] = not last
        return rows.assign(chance=chances, undecided=undecided)

    return work


def copy_numbers(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often each document goes into a mix of the sources at their target sizes.

    Returns doc_id, source, digest (a hash of the text), size, repeats,
    source_size, target and copies.  Rows equal in id, source and text are
    one unit: repeats counts them, and all of them get the same copies.
    Every document of a source is due target / source_size copies; the whole
    part is given, the fraction is rounded by a tree of pivotal steps, so the
    words taken of a source differ from its target by less than one
    document.  Results depend on the rows and ``seed`` alone.  Documents
    without words get the whole part of their source's copies.
    """
    kind = docs.schema["doc_id"].dataType
    units = saved(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("digest"),
                    word_count(F.col("text").cast("string")).alias("size"))
        .groupBy("doc_id", "source", "digest").agg(F.first("size").alias("size"), F.count("*").alias("repeats")),
        "sizes")
    targets = saved(source_targets(units.select("source", (F.col("size") * F.col("repeats")).alias("size")),
                                   weights, most), "targets")
    due = (F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(1.0)))
    named = targets.withColumnRenamed("source", "of")
    rows = units.join(named, units["source"].eqNullSafe(named["of"])).drop("of").withColumn(
        "copies", F.floor(due + 1e-9)).withColumn("chance", F.greatest(due - F.col("copies"), F.lit(0.0)))
    whole = (F.col("size") == 0) | (F.col("chance") < 1e-9)
    leaves = max(1, -(-units.count() // LEAF))
    nodes = (rows.where(~whole).withColumn("node", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(leaves)))
             .withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("undecided", F.lit(True)))
    decided = [rows.where(whole).select(*rows.columns)]
    keys = ["node"]
    while True:
        last = leaves == 1
        nodes = saved(nodes.groupBy(*keys).applyInPandas(_rounding(last, seed), nodes.schema), "rounded")
        decided.append(nodes.where("not undecided").withColumn("doc_id", F.col("doc_id").cast(kind))
                       .select(*rows.columns))
        if last:
            break
        nodes = nodes.where("undecided").withColumn("node", F.floor(F.col("node") / FAN_IN))
        leaves, keys = -(-leaves // FAN_IN), ["source", "node"]
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    return every.withColumn("copies", (F.col("copies") + F.when(whole, 0).otherwise(F.col("chance"))).cast("int")).drop(
        "chance")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows that it doesn't take are gone."""
    taken = copy_numbers(docs, weights, most, seed).where("copies > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("digest").alias("of_digest"), "copies")
    same = (docs["doc_id"].eqNullSafe(taken["of_id"]) & (F.xxhash64(docs["text"]) == taken["of_digest"])
            & docs["source"].cast("string").eqNullSafe(taken["of_source"]))
    return docs.join(taken, same).select(
        *[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), taken["copies"])).alias("of_copy")).drop(
        "of_copy")
