"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node, component.

    ``links`` has columns a and b of one orderable type; loops and links
    with a null end say nothing and are left out, and an empty table gives
    an empty one.  Every pass hangs all larger neighbours of a node on its
    smallest neighbour, then does the same for the smaller ones, until only
    stars are left, which takes about log(longest path) passes.  Each pass
    is two aggregates and two joins, so no group is ever held in one task.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.union(lowest).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum, equal only when a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
