"""Incident reports and statement families on small built rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dbpulse import runners
from dbpulse.check_sql import check_sql
from dbpulse.operators import sessions, workload
from dbpulse.sources import curate
from dbpulse.sources.schemas import SCHEMAS
from tests.helpers import assert_same_rows, duckdb_result

T = datetime(2026, 3, 2, 10)


def test_normalised_statement(spark):
    # Made-up statements: literals, numbers, quoted names, spacing and unclosed quotes.
    cases = {"select  *\n from t where a = 'it''s' and b=12.5e3": "SELECT * FROM T WHERE A = ? AND B=?",
             ' x "Mixed  Case" :1 t2.c3 ': 'X "Mixed  Case" :1 T2.C3', "a 'open": "A ?", "": "", "1": "?",
             "in ('a','b')": "IN (?,?)", "x" * 9: "X" * 9, "'" + "y" * 30000 + "'": "?"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", workload.normalised_statement(F.col("s"))).collect()} == cases


def test_statement_families(spark):
    # Made-up statements and statistics, one of them repeated.
    texts = spark.createDataFrame([("a", "select 1"), ("b", "SELECT  2"), ("c", "select x"), ("d", "select 'y'")],
                                  "sql_id string, sql_text string")
    stats = spark.createDataFrame(
        [(1, 1, "a", 5, 2, 1_000_000), (1, 1, "a", 5, 2, 1_000_000), (2, 1, "a", 5, 1, 500_000), (1, 1, "b", 6, 4, 1_500_000)],
        "snap_id long, instance_number long, sql_id string, plan_hash_value long, executions_delta long, "
        "elapsed_time_delta long")
    got = {tuple(r) for r in workload.statement_families(texts, stats).collect()}
    assert got == {("SELECT ?", 3, 7, 3.0, "a"), ("SELECT X", 1, None, None, "c")}


def test_incident_report_reads_curated_days(spark, sf0001, tmp_path):
    path, _ = curate.load_table(spark, f"{sf0001}/session_samples.parquet", str(tmp_path))
    raw, curated = runners.incident_report(spark, sf0001), runners.incident_report(spark, sf0001, curated=path)
    assert sorted(map(str, raw.collect())) == sorted(map(str, curated.collect()))
    assert "PartitionFilters: [isnotnull(day" in curated._jdf.queryExecution().toString()


def test_top_blockers_on_rows_that_block(spark):
    # Made-up samples: two sessions wait for session 9; another waits for one that wasn't sampled.
    event = "enq: TX - row lock contention"
    base = {"snap_id": 1, "instance_number": 1, "sql_exec_start": T, "current_obj_no": 7}
    rows = [base | {"sample_id": n, "sample_time": T + timedelta(seconds=10 * n), "session_id": s, "session_serial_no": 1,
                    "sql_id": f"w{s}", "event": event, "blocking_session": b, "blocking_session_serial_no": 1}
            for n in (1, 2) for s, b in ((1, 9), (2, 9), (3, 8))]
    rows += [base | {"sample_id": n, "sample_time": T + timedelta(seconds=10 * n), "session_id": 9,
                     "session_serial_no": 1, "sql_id": "b", "client_id": "c", "module": "m"} for n in (1, 2)]
    rows.append(rows[0] | {"session_id": 4, "sql_exec_start": None})
    names = SCHEMAS["session_samples"].names
    samples = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["session_samples"])
    objects = spark.createDataFrame([(7, "ORD_HDR")], "object_id long, object_name string")
    texts = spark.createDataFrame([("b", "  " + "x" * 5000)], "sql_id string, sql_text string")
    got = {r.blocking_session: r for r in sessions.top_blockers(samples, objects, texts).collect()}
    assert (got[9].sessions, got[9].samples, got[9].client_id, got[9].sql_text) == (2, 2, "c", "x" * 4000)
    assert (got[8].sessions, got[8].samples, got[8].client_id, got[8].sql_text) == (1, 2, None, None)


def test_top_blockers_with_many_waiters_equals_its_sql(spark, tmp_path):
    # Made-up samples: 40 sessions over 50 ticks, most of them waiting for another; some rows repeat or lack a value.
    session, tick, row = F.col("id") % 40, F.floor(F.col("id") / 40), F.col("id")
    made = {"snap_id": F.floor(tick / 20), "sample_id": tick, "instance_number": row % 2, "session_id": session,
            "session_serial_no": F.when(row % 97 != 0, session % 3),
            "sample_time": F.timestamp_seconds(1_772_000_000 + 10 * tick),
            "sql_exec_start": F.when(row % 11 != 0, F.timestamp_seconds(1_772_000_000 + 9 * tick)),
            "event": F.when(row % 4 != 0, F.lit("enq: TX - row lock contention")), "current_obj_no": 7 + row % 2,
            "blocking_session": F.when(row % 13 != 0, session % 5), "blocking_session_serial_no": session % 5 % 3,
            "client_id": F.when(session % 2 == 0, session.cast("string")), "sql_id": session.cast("string")}
    schema = SCHEMAS["session_samples"]
    samples = spark.range(2000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    tables = {"session_samples": samples.union(samples.where("sample_id % 3 = 0")),
              "db_objects": spark.createDataFrame([(7, "ORD_HDR"), (8, "OTHER")], "object_id long, object_name string"),
              "sql_texts": spark.createDataFrame([("1", "\t select 1 "), ("2", "x")], "sql_id string, sql_text string")}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = duckdb_result(check_sql("top_blockers"), str(tmp_path))
    assert len(expected) > 5
    assert_same_rows(runners.top_blockers(spark, str(tmp_path)), expected)
