"""Whitening against exact fractions and numpy on small vectors, with odd ones among them."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from dbpulse.llm import queries, whitening

NAN, INF = float("nan"), float("inf")


def _write(spark, path, rows) -> None:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long, whitened string").write.parquet(
        f"{path}/embeddings.parquet")


@pytest.fixture(scope="module")
def vectors() -> list[list[float]]:
    made = np.random.default_rng(1).normal(size=(60, 5)) @ np.random.default_rng(2).normal(size=(5, 5))
    return made.astype(np.float32).tolist()


def test_whitened_rows_equal_a_direct_computation(spark, tmp_path, vectors):
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [NAN] * 5, [INF, 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v, 7, "x") for i, v in enumerate([*vectors, vectors[0], *odd])] + [(None, vectors[1], 7, "x")]
    _write(spark, tmp_path, rows)
    got = queries.whiten_embeddings(spark, str(tmp_path)).collect()
    kept = [(i, [math.floor(64 * x) + 1_000_000 for x in v]) for i, v, *_ in rows if v not in odd]
    n, sums = len(kept), [sum(column) for column in zip(*(x for _, x in kept))]
    assert len(got) == 5 * n and {r.n for r in got} == {n}
    exact = [[Fraction(x) - Fraction(s, n) for x, s in zip(row, sums)] for _, row in kept]
    spread = np.array([[float(sum(r[a] * r[b] for r in exact) / n) for b in range(5)] for a in range(5)])
    values, axes = np.linalg.eigh(spread)
    deviation = {i: sum((n * x - s) ** 2 for x, s in zip(row, sums)) for i, row in kept}
    white = {i: np.array([float(x) for x in row]) @ axes / np.sqrt(values) for (i, _), row in zip(kept, exact)}
    for row in got:
        place = 5 - row.component
        assert row.deviation == deviation[row.vec_id]
        assert abs(abs(row.whitened) - abs(white[row.vec_id][place])) < 1e-8
        assert abs(row.explained - values[place] / values.sum()) < 1e-12 and row.identity_error < 1e-9


def test_flat_directions_get_no_component(spark, tmp_path):
    _write(spark, tmp_path, [(i, [float(i), 2.0 * i, 5.0], 0, "") for i in range(9)])
    got = queries.whiten_embeddings(spark, str(tmp_path)).collect()
    assert {r.component for r in got} == {1} and len(got) == 9
    assert abs(got[0].explained - 1) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "")], [(1, [1.0, 2.0], 0, "")] * 3])
def test_tables_without_spread_give_no_rows(spark, tmp_path, rows):
    _write(spark, tmp_path, rows)
    assert queries.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_sums_stay_exact_beyond_64_bits():
    rows = np.array([[2**40, -2**40], [2**40 + 1, 3], [-2**41, 5]], np.int64)
    assert whitening.pair_squares(rows) == [sum(int(r[0]) ** 2 for r in rows), sum(int(r[0] + r[1]) ** 2 for r in rows),
                                            sum(int(r[1]) ** 2 for r in rows)]
