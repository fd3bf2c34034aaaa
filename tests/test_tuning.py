"""Full scans, slow hours and statement dossiers on small built rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from dbpulse.__main__ import _parameter
from dbpulse.jobs import dossier
from dbpulse.operators import tuning
from dbpulse.sources.schemas import SCHEMAS

T = datetime(2026, 3, 2, 10)


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _samples(spark, rows):
    """One sample per row, ten seconds apart, by one session; the first is delivered twice."""
    rows = [{"snap_id": 1, "instance_number": 1, "session_id": 1, "session_serial_no": 1, "session_state": "ON CPU",
             "sample_id": n, "sample_time": T + timedelta(seconds=10 * n)} | row for n, row in enumerate(rows)]
    return _table(spark, "session_samples", [rows[0], *rows])


def test_full_scans_count_a_sample_once_per_table(spark):
    # Made-up plans: line 1 of statement a is stored by two child cursors, line 2 is an index access.
    line = {"plan_source": "history", "plan_hash_value": 5, "operation": "TABLE ACCESS", "options": "FULL",
            "object_no": 7}
    lines = _table(spark, "plan_lines", [
        line | {"sql_id": "a", "id": 1, "child_number": 0}, line | {"sql_id": "a", "id": 1, "child_number": 1},
        line | {"sql_id": "a", "id": 2, "options": "BY INDEX ROWID"},
        line | {"sql_id": "b", "id": 1, "options": "STORAGE FULL"},
        line | {"sql_id": "b", "id": 3, "object_no": 8}, line | {"sql_id": "b", "id": 4, "object_no": None},
        line | {"sql_id": "b", "id": 5, "plan_source": "cursor"}])
    on = {"sql_plan_hash_value": 5}
    samples = _samples(spark, [
        on | {"sql_id": "b", "sql_plan_line_id": 1, "delta_read_io_bytes": 10},
        on | {"sql_id": "a", "sql_plan_line_id": 1}, on | {"sql_id": "a", "sql_plan_line_id": 2},
        *[on | {"sql_id": "b", "sql_plan_line_id": n} for n in (3, 4, 5)], {"sql_id": "a", "sql_plan_line_id": 1}])
    objects = _table(spark, "db_objects", [{"object_id": 7, "owner": "O", "object_name": "T", "num_rows": 3}])
    got = [tuple(r) for r in tuning.full_scans(samples, lines, objects).collect()]
    assert got == [(7, "O", "T", 3, 2, 10, 2, "a"), (8, None, None, None, 1, None, 1, "b")]
    assert tuning.full_scans(samples, lines, objects, period=(T + timedelta(seconds=10), None)).first()["samples"] == 1


def test_slow_hours_compare_with_the_median_hour(spark):
    # Made-up statistics: four hours of 1, 1, 3 and 9 seconds an execution, and one without executions.
    hours = [(10, 10), (10, 10), (2, 6), (2, 18), (0, 50), (None, 70)]
    calendar = _table(spark, "snap_calendar", [
        {"snap_id": n, "instance_number": 1, "begin_interval_time": T + timedelta(hours=n, minutes=5)} for n in range(6)])
    rows = [{"snap_id": n, "instance_number": 1, "sql_id": "a", "plan_hash_value": n, "executions_delta": x,
             "elapsed_time_delta": s * 1_000_000, "cpu_time_delta": s * 250_000} for n, (x, s) in enumerate(hours)]
    stats = _table(spark, "sqlstat_deltas", [*rows, rows[3]])
    got = [tuple(r) for r in tuning.slow_hours(stats, calendar).collect()]
    assert got == [("a", T + timedelta(hours=3), 2, 9.0, 2.0, 14.0, 25.0, None)]
    assert tuning.slow_hours(stats, calendar, factor=1.4).count() == 2


def test_dossier_names_what_most_samples_show(spark):
    # Made-up samples: events and modules tie, blanks stand for missing text, object 9 is unknown.
    samples = _samples(spark, [
        {"sql_id": "a", "event": " ", "module": "m2", "current_obj_no": 7, "blocking_session": 3},
        {"sql_id": "a", "event": "read", "module": "m1", "current_obj_no": 9},
        {"sql_id": "a", "event": "read", "module": "\t", "current_obj_no": 9},
        {"sql_id": "a", "module": None, "current_obj_no": 9}, {"sql_id": " "}, {"sql_id": None}, {"sql_id": "b"}])
    stats = _table(spark, "sqlstat_deltas", [
        {"snap_id": n, "instance_number": 1, "sql_id": "a", "plan_hash_value": p, "executions_delta": 2,
         "elapsed_time_delta": 500_000} for n, p in ((1, 5), (1, 5), (2, 5), (2, 6))])
    texts = _table(spark, "sql_texts", [{"sql_id": "a", "sql_text": " select 1 "}, {"sql_id": "c", "sql_text": "x"}])
    objects = _table(spark, "db_objects", [{"object_id": 7, "object_name": "T"}])
    got = {r["sql_id"]: tuple(r)[1:] for r in tuning.statement_dossier(samples, stats, texts, objects).collect()}
    assert got == {"a": (" select 1 ", 2, 6, 1.5, 4, 1, "ON CPU", "m1", "T"),
                   "b": (None, 0, None, None, 1, 0, "ON CPU", None, None),
                   "c": ("x", 0, None, None, 0, 0, None, None, None)}
    assert [r[0] for r in tuning.statement_dossier(samples, stats, texts, objects, ["c", "none"]).collect()] == ["c"]


def test_dossier_job_writes_its_parts_for_the_given_statements(spark, sf0001, tmp_path):
    binds = spark.read.parquet(f"{sf0001}/bind_captures.parquet")
    chosen = [r[0] for r in binds.select("sql_id").distinct().orderBy("sql_id").limit(2).collect()]
    written = {r["report"]: r for r in dossier.write_dossier(spark, sf0001, str(tmp_path), chosen).collect()}
    assert set(written) == {"overview", "plan_texts", "plan_costs", "binds"} and written["overview"]["rows"] == 2
    for part in written.values():
        ids = {r[0] for r in spark.read.parquet(part["path"]).select("sql_id").distinct().collect()}
        assert ids <= set(chosen) and part["rows"] > 0


def test_statement_ids_stay_text_on_the_command_line():
    assert _parameter("sql_id=123") == ("sql_id", "123") and _parameter("sql_ids=7") == ("sql_ids", ("7",))
    assert _parameter("n=7") == ("n", 7)
