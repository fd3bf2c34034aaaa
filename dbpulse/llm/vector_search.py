"""Exact nearest neighbours by inner product, pruned with statistics of vector segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Queries and candidates that meet in one task.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192

#: Candidates and queries scored together within a task.
_CANDIDATES_AT_ONCE, _QUERIES_AT_ONCE = 2048, 256

#: Components per segment at each resolution, coarse to fine.
SEGMENTS = (16, 4, 2)

#: Stands for no score; scores themselves stay above it.
_NONE = np.iinfo(np.int64).min


def grid_vector(vector: Column, scale: int = 64) -> Column:
    """Components as whole numbers floor(scale * x); null if the vector or any component isn't a finite number."""
    value = vector.cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(value, lambda x: F.floor(x * scale).cast("double")))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Mean and deviation of every segment, scaled so that the inner product of two rows bounds the vectors' own.

    Within a segment the product of two vectors is its length times the
    product of their means, plus the product of what deviates from them,
    which is at most its length times the product of the deviations.
    """
    width = -(-vectors.shape[1] // length) * length
    parts = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.concatenate([parts.mean(2), parts.std(2)], axis=1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; one too large for a long is held at the limit."""
    scores = queries @ vectors.T
    longest = [np.linalg.norm(rows, axis=1).max(initial=0) for rows in (queries, vectors)]
    if longest[0] * longest[1] < 2**53:
        return scores.astype(np.int64)
    # Sums of longs wrap around, so they are right wherever the result fits, and far from the rounded one elsewhere.
    exact = queries.astype(np.int64) @ vectors.astype(np.int64).T
    return np.where(np.abs(scores - exact) < 2**62, exact, np.where(scores > 0, -(_NONE + 1), _NONE + 1))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of one query, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        missing = k - len(above)
        if len(level) > missing:
            level = level[np.argpartition(ids[level], missing - 1)[:missing]]
        keep = np.concatenate([above, level])
        ids, scores = ids[keep], scores[keep]
    return ids, scores


def block_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best candidates in one block, rows of its own id left out.

    Once a query has k candidates, only those whose bound reaches the worst
    of them are looked at: bounds are computed coarse to fine, each for what
    the one before has left, and inner products for the survivors alone.
    """
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    ids, vectors = ids[order], vectors[order]
    rounding = 1e-9 * np.linalg.norm(queries, axis=1)[:, None] * norms.max(initial=0)
    bounds = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    for low in range(0, len(queries), _QUERIES_AT_ONCE):
        some = slice(low, low + _QUERIES_AT_ONCE)
        count = len(queries[some])
        found = [(np.zeros(0, ids.dtype), np.zeros(0, np.int64)) for _ in range(count)]
        worst = np.full(count, _NONE)
        for start in range(0, len(vectors), _CANDIDATES_AT_ONCE):
            left = np.arange(start, min(start + _CANDIDATES_AT_ONCE, len(vectors)))
            for mine, theirs in bounds if (worst > _NONE).all() else ():
                reach = mine[some] @ theirs[left].T
                left = left[(reach >= worst[:, None] - rounding[some]).any(0)]
            scores = _products(queries[some], vectors[left])
            scores[query_ids[some, None] == ids[left]] = _NONE
            for i in np.flatnonzero((scores >= worst[:, None]).any(1)).tolist() if len(left) else ():
                good = (scores[i] >= worst[i]) & (scores[i] > _NONE)
                found[i] = _best(np.append(found[i][0], ids[left][good]), np.append(found[i][1], scores[i][good]), k)
                if len(found[i][0]) == k:
                    worst[i] = found[i][1].min()
        for i, (near, scores) in enumerate(found):
            yield int(query_ids[low + i]), near, scores


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k highest inner products, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (array of whole numbers as
    doubles, see ``grid_vector``); scores are exact.  Rows with a null id or
    vector take no part, repeated rows count once, a query never meets rows
    of its own id, and a shorter vector counts as padded with zeros.  Blocks
    of queries meet blocks of all candidates, each pair in a task of its own,
    which passes on k rows a query.
    """
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = df.select("vec_id", "vector").where("vec_id is not null and vector is not null").distinct()
        count = max(1, -(-rows.count() // size))
        # An int like the other side's number of this block: equal keys of two types go to different tasks.
        return rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")), count

    asked, across = blocks(queries, QUERY_BLOCK)
    known, down = blocks(candidates, CANDIDATE_BLOCK)
    asked = asked.select("vec_id", "vector", F.col("own").alias("q"), F.explode(
        F.sequence(F.lit(0), F.lit(down - 1))).alias("c"))
    known = known.select("vec_id", "vector", F.col("own").alias("c"), F.explode(
        F.sequence(F.lit(0), F.lit(across - 1))).alias("q"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(left["vector"].map(len).max(), right["vector"].map(len).max(), 1)
        rows = list(block_search(left["vec_id"].to_numpy(), _matrix(left["vector"], width),
                                 right["vec_id"].to_numpy(), _matrix(right["vector"], width), k))
        return pd.DataFrame({"query_id": np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]),
                             "vec_id": np.concatenate([r[1] for r in rows]),
                             "score": np.concatenate([r[2] for r in rows])}).astype("int64")

    found = asked.groupBy("q", "c").cogroup(known.groupBy("q", "c")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
