"""Comparing the members of buckets with each other, however large a bucket is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.tables import saved


def tiled(rows: DataFrame, member: str, size: int) -> DataFrame:
    """``rows`` with buckets of over ``size`` rows cut into tiles, and a bucket for every pair of tiles.

    ``rows`` has a long column bucket.  Any two members of a bucket still
    meet in one, and none holds much more than twice ``size`` rows.
    """
    crowded = saved(rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > size), "crowded")
    if crowded.isEmpty():
        return rows
    tiles = F.ceil(F.coalesce("n", F.lit(1)) / size).cast("int")
    pairs = rows.join(crowded, "bucket", "left").select(
        *rows.columns, F.pmod(F.xxhash64(member), tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    return pairs.withColumn("bucket", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).drop(
        "own", "other")


def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by bucket, cut anew so that no bucket is split between two."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            keys = rows["bucket"].to_numpy()
            end = int(np.searchsorted(keys, keys[-1]))
            yield rows.iloc[:end]
            rest = rows.iloc[end:]
    if rest is not None:
        yield rest


class Roots:
    """Which of a few members are already connected."""

    def __init__(self, count: int) -> None:
        self.parent = np.arange(count)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = int(self.parent[i])
        return i

    def join(self, i: int, j: int) -> bool:
        """Connect two members; False if they were connected before."""
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
