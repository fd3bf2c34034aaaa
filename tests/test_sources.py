"""Scans under declared schemas, format round trips and partitioning invariance."""

from __future__ import annotations

import os
import tempfile

import pytest

from dbpulse.operators import sessions, workload
from dbpulse.sources import curate
from dbpulse.sources.schemas import SCHEMAS
from dbpulse.sources.tables import Telemetry, read_table


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_formats_round_trip_under_declared_schema(spark, sf0001, fmt):
    src = read_table(spark, sf0001, "bind_captures")
    out = tempfile.mkdtemp(prefix="dbpulse-fmt-", dir="/tmp")
    writer = src.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(os.path.join(out, "bind_captures"))
    else:
        writer.json(os.path.join(out, "bind_captures"))
    back = read_table(spark, out, "bind_captures", fmt=fmt)
    assert back.schema == SCHEMAS["bind_captures"]
    if fmt == "json":
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    else:
        assert back.count() == src.count()


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    t = Telemetry(spark, sf001)
    one = t.session_samples.coalesce(1)
    many = t.session_samples.repartition(17)
    for report in (lambda s: workload.long_running_sql(s, t.sql_texts),
                   lambda s: workload.memory_growth(s),
                   lambda s: sessions.top_blockers(s, t.db_objects, t.sql_texts),
                   lambda s: workload.plan_line_timeline(s)):
        a = sorted(map(tuple, report(one).collect()), key=repr)
        b = sorted(map(tuple, report(many).collect()), key=repr)
        assert a == b


def test_load_all_curates_every_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="dbpulse-load-", dir="/tmp")
    done = curate.load_all(spark, sf0001, out)
    assert set(done) == set(SCHEMAS)
    texts = curate.read_curated(spark, done["sql_texts"], "sql_texts")
    assert texts.count() == read_table(spark, sf0001, "sql_texts").count()


def test_curated_day_pruning(spark, sf0001):
    out = tempfile.mkdtemp(prefix="dbpulse-days-", dir="/tmp")
    path, _ = curate.load_table(spark, os.path.join(sf0001, "session_samples.parquet"), out)
    some = curate.read_curated(spark, path, days=("2026-03-03", "2026-03-04"))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    from pyspark.sql import functions as F
    days = {r[0].isoformat() for r in some.select(F.to_date("sample_time")).distinct().collect()}
    assert days <= {"2026-03-03", "2026-03-04"} and days
