"""Whitening of embeddings, from exact sums of whole-number vectors.

The covariance of two dimensions follows from variances alone:
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.  So every task adds up the
squares of each dimension and of each sum of two dimensions, as whole numbers,
and the sums of all tasks give the covariance matrix without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors whose squares are added up together within a task.
_ROWS_AT_ONCE = 4096

#: Components with an eigenvalue below this part of the largest carry only rounding errors.
_FLAT = 1e-12


def grid_vector(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Components as whole numbers floor(scale * x) + shift.

    Null if the vector or a component isn't a finite number, or is too large for whole numbers of 53 bits.
    """
    value = vector.cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale > 2.0 ** 53))
    return F.when(~odd, F.transform(value, lambda x: F.floor(x * scale).cast("long") + shift))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones padded with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _exact(centred: np.ndarray, terms: int) -> np.ndarray:
    """The same numbers, as Python's own if ``terms`` squares of sums of two could pass 64 bits."""
    largest = int(np.abs(centred).max(initial=0))
    return centred if 4 * largest * largest * terms < 1 << 62 else centred.astype(object)


def pair_squares(centred: np.ndarray) -> list[int]:
    """Sums over the rows of (a + b)**2 for all dimensions a <= b, where a + a counts as a alone."""
    values = _exact(centred, len(centred))
    sums = []
    for a in range(values.shape[1]):
        both = values[:, a:] + values[:, a:a + 1]
        both[:, 0] = values[:, a]
        sums += (both * both).sum(0).tolist()
    return sums


def covariance(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix (divisor n) from sums and ``pair_squares`` of the same rows, each entry rounded once."""
    width = len(sums)
    above = np.triu_indices(width)
    spread = {}  # n**2 times the variance of a dimension or of a sum of two
    for a, b, square in zip(*(i.tolist() for i in above), squares):
        total = sums[a] if a == b else sums[a] + sums[b]
        spread[a, b] = n * square - total * total
    out = np.zeros((width, width))
    for a, b in spread:
        cross = spread[a, b] if a == b else spread[a, b] - spread[a, a] - spread[b, b]
        out[a, b] = out[b, a] = cross / ((1 if a == b else 2) * n * n)
    return out


@dataclass
class Whitening:
    """What whitening needs to know of the rows it was fitted on.

    ``centre`` holds whole numbers near the means and ``sums`` the sums of
    what vectors differ from them, so that means aren't rounded.
    """

    n: int
    centre: np.ndarray
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        """Rows of unit variance and no correlation, from rows less ``centre``."""
        means = np.array([total / self.n for total in self.sums])
        return (centred - means) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, centred: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n * x - sum of x)**2 for every row, exactly."""
        largest = (int(np.abs(centred).max(initial=0)) + 1) * self.n
        kind = np.int64 if largest * largest * max(1, centred.shape[1]) < 1 << 62 else object
        off = centred.astype(kind) * self.n - np.array(self.sums, kind)
        return (off * off).sum(1).tolist()


def _column_sums(vectors: DataFrame, width: int, centre: np.ndarray, values, count: int) -> list[int]:
    """Sums over all rows of the ``count`` numbers that ``values`` makes of each batch of centred rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * count
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = _matrix(batch.column(0).slice(start, _ROWS_AT_ONCE), width) - centre
                total = [a + b for a, b in zip(total, values(rows))]
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()),
                                          pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["place", "total"])

    parts = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(total) for _, total in sorted(map(tuple, parts.collect()))] or [0] * count


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Fit the first ``most`` components on column vector (arrays of whole numbers, null ones left out).

    Only sums reach the driver: one per dimension and one per pair of them.
    Shorter vectors count as padded with zeros.  Directions without any
    spread have no unit variance to give and get no component; without rows
    there is no fit.
    """
    rows = vectors.select("vector").where("vector is not null")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return None
    zero = np.zeros(width, np.int64)
    totals = _column_sums(rows, width, zero, lambda x: _exact(x, len(x)).sum(0).tolist(), width)
    centre = np.array([total // n for total in totals], np.int64)
    sums = [total - n * int(c) for total, c in zip(totals, centre)]
    squares = _column_sums(rows, width, centre, pair_squares, width * (width + 1) // 2)
    spread = covariance(n, sums, squares)
    eigenvalues, components = np.linalg.eigh(spread)
    keep = [i for i in np.argsort(-eigenvalues, kind="stable")[:most] if eigenvalues[i] > _FLAT * eigenvalues.max()]
    return Whitening(n, centre, sums, components[:, keep], eigenvalues[keep], eigenvalues[keep] / np.trace(spread))


def transform(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with columns deviation (decimal) and whitened (array of doubles); rows without vector are left out.

    Deviation is the squared distance from the mean times n squared, a whole
    number.  Columns of these names are replaced; others pass through.
    """
    width = len(model.centre)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def apply(column: pa.Array) -> pa.Array:
        rows = _matrix(column, width) - model.centre
        white = model.whitened(rows)
        ends = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(map(Decimal, model.deviations(rows)), pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["deviation", "whitened"])

    found = vectors.where("vector is not null").withColumn("whitened", apply("vector"))
    return found.withColumn("deviation", F.col("whitened.deviation")).withColumn("whitened", F.col("whitened.whitened"))


def identity_error(whitened: DataFrame) -> float:
    """Largest difference between the covariance of column whitened and the identity matrix; 0 without rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                sums = np.vstack([rows.sum(0), rows.T @ rows]).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(sums)), pa.int32()), pa.array(sums),
                     pa.array(np.full(len(sums), batch.num_rows))], ["place", "total", "n"])

    parts = whitened.select("whitened").mapInArrow(add, "place int, total double, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    found = sorted(map(tuple, parts.collect()))
    if not found:
        return 0.0
    width = int((np.sqrt(1 + 4 * len(found)) - 1) / 2)
    means = np.array([total / n for _, total, n in found]).reshape(width + 1, width)
    return float(np.abs(means[1:] - np.outer(means[0], means[0]) - np.eye(width)).max())
