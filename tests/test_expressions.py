"""Exact rounding, time differences and blank handling against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction


from dbpulse.functions.expressions import (
    blank_to_null, elapsed_seconds, keep_null_greatest, round_ratio, stddev_or_zero, text_prefix, trimmed_prefix,
)


def _half_away(n: int, d: int, places: int) -> float:
    q = Fraction(n, d) * 10 ** places
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10 ** places


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(1005, 1000), (5, 2), (-5, 2), (1, 8), (-1, 8), (0, 3), (2675, 1000), (1, 3)]
    pairs += [(rng.randint(-10 ** 12, 10 ** 12), rng.randint(1, 10 ** 6)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio("n", "d", 0).alias("r0"),
                    round_ratio("n", "d", 2).alias("r2")).collect()
    for r in got:
        assert r.r0 == _half_away(r.n, r.d, 0), r
        assert r.r2 == _half_away(r.n, r.d, 2), r


def test_round_ratio_null_and_zero_divisor(spark):
    df = spark.createDataFrame([(None, 3), (3, 0), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()] == [None, None, None]


def test_elapsed_seconds_floors_both_ends_and_crosses_midnight(spark):
    rows = [(dt.datetime(2026, 3, 2, 23, 59, 59, 900000), dt.datetime(2026, 3, 3, 0, 0, 1, 100000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_seconds("a", "b")).first()[0] == 2


def test_blank_text_and_prefix(spark):
    # made-up strings for the test: blanks, tabs and inner spaces
    df = spark.createDataFrame([("",), ("  \t ",), (" a b\t",), (None,)], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == [None, None, " a b\t", None]
    got = [r[0] for r in df.select(text_prefix("s", 3)).collect()]
    assert got == ["", "", "a", None]
    got = [r[0] for r in df.select(trimmed_prefix("s", 3)).collect()]
    assert got == ["", "", "a b", None]


def test_greatest_keeps_null_and_stddev_of_one_is_zero(spark):
    df = spark.createDataFrame([(-3,), (None,), (5,)], "x long")
    assert [r[0] for r in df.select(keep_null_greatest("x")).collect()] == [0, None, 5]
    one = spark.createDataFrame([(2.0,)], "x double")
    assert one.agg(stddev_or_zero("x")).first()[0] == 0.0
