"""Every report that carries check SQL equals it, row for row, on two data sets.

``sf0.01`` is the regular data; ``odd`` adds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from dbpulse import runners
from dbpulse.check_sql import available, check_sql
from tests.helpers import assert_same_rows, duckdb_result

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_check_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    expected = duckdb_result(check_sql(name), base)
    got = getattr(runners, name)(spark, base)
    assert_same_rows(got, expected)
