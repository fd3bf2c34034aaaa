"""Exact rounding, guarded division, time arithmetic and text helpers.

All helpers return native Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as blanks around text values: space and tab.
BLANKS = " \t"

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_ratio(numerator: Column | str, denominator: Column | str, places: int = 0) -> Column:
    """``numerator / denominator * 10^places`` rounded half away from zero, as a bigint.

    Both inputs are integral.  The quotient is formed in 38-digit decimal
    integer arithmetic as ``(2 * |n| * 10^p + |d|) div (2 * |d|)`` and the
    sign is applied afterwards, so no binary floating-point value is ever
    rounded.  A NULL input or a zero denominator gives NULL.
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    abs_d = F.nullif(F.abs(d), F.lit(0).cast(_WIDE))
    doubled = (F.abs(n) * F.lit(2 * 10 ** places).cast(_WIDE) + abs_d).cast(_WIDE)
    whole = F.call_function("div", doubled, (abs_d * F.lit(2).cast(_WIDE)).cast(_WIDE))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -whole).otherwise(whole)


def round_ratio(numerator: Column | str, denominator: Column | str, places: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as a double."""
    return scaled_ratio(numerator, denominator, places).cast("double") / F.lit(float(10 ** places))



def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, both floored to the second first.

    This is true elapsed time, so an execution that crosses midnight is not
    negative.  NULL on either side gives NULL.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))).cast("long")


def hour_floor(ts: Column | str) -> Column:
    """Floor a wall-clock timestamp to the hour, keeping ``timestamp_ntz``."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def trim_blanks(text: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(_col(text), F.lit(BLANKS))


def blank_to_null(text: Column | str) -> Column:
    """An empty or all-blank string becomes NULL; anything else is kept byte for byte."""
    c = _col(text)
    return F.when(trim_blanks(c) != F.lit(""), c)


def text_prefix(text: Column | str, length: int) -> Column:
    """The first ``length`` characters of a text, then outer blanks trimmed."""
    return trim_blanks(F.substring(_col(text), 1, length))


def trimmed_prefix(text: Column | str, length: int) -> Column:
    """Outer blanks trimmed, then the first ``length`` characters."""
    return F.substring(trim_blanks(text), 1, length)


def stddev_or_zero(value: Column | str) -> Column:
    """Sample standard deviation that is 0 for a single value (NULL for none)."""
    c = _col(value)
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def keep_null_greatest(value: Column | str, floor: float | int = 0) -> Column:
    """``greatest(value, floor)`` that keeps NULL as NULL."""
    c = _col(value)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def ts_lit(value: str | _dt.datetime | _dt.date | Column) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text; a Column is cast as it is."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value).replace("T", " ")
    return F.lit(text).cast("timestamp_ntz")


def in_period(ts: Column | str, period: Sequence | None) -> Column:
    """Inclusive range test; ``None`` or a missing end leaves that side open."""
    c = _col(ts)
    cond = F.lit(True)
    if not period:
        return cond
    start, end = period
    if start is not None:
        cond = cond & (c >= ts_lit(start))
    if end is not None:
        cond = cond & (c <= ts_lit(end))
    return cond
