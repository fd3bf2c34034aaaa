"""Streams, curation and the capture log: batch equality, restarts and re-runs."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from dbpulse.check_sql import check_sql
from dbpulse.operators import workload
from dbpulse.sources import capture_log, curate
from dbpulse.sources.schemas import SCHEMAS
from dbpulse.sources.tables import read_table
from dbpulse.streaming import activity, dml
from tests.helpers import assert_same_rows, duckdb_result


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="dbpulse-test-", dir="/tmp")


def _split_by_day(df, folder: str, column: str) -> list[str]:
    """Write one Parquet file per day of ``column`` into ``folder`` (arrival order)."""
    days = [r[0] for r in df.select(F.to_date(column).alias("d")).distinct().orderBy("d").collect()]
    paths = []
    for i, d in enumerate(days):
        part = df.where(F.to_date(column) == F.lit(d))
        path = os.path.join(folder, f"part{i:02d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_activity_stream_survives_restart_and_equals_batch(spark, sf0001):
    scratch = _scratch()
    samples = read_table(spark, sf0001, "session_samples")
    texts = read_table(spark, sf0001, "sql_texts")
    staged = _split_by_day(samples, os.path.join(scratch, "staged"), "sample_time")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def deliver(paths):
        for p in paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))

    def run(lateness):
        activity.start_activity_stream(spark, source, texts, sink, ckpt, os.path.join(scratch, "clock"),
                                       lateness=lateness).awaitTermination()
        return activity.read_activity(spark, sink)

    half = len(staged) // 2
    deliver(staged[half:])  # the newest days arrive first
    assert run("8 days").isEmpty()  # no window is closed, since older samples may still come
    deliver(staged[:half])
    assert run("8 days").isEmpty()
    last = samples.agg(F.max("sample_time")).first()[0]
    activity.close_windows(spark, os.path.join(scratch, "clock"), last + dt.timedelta(hours=1), "8 days")
    got = run("8 days")
    assert run("8 days").count() == got.count()
    expected = duckdb_result(check_sql("activity_stream"), sf0001)
    assert_same_rows(got, expected)


def test_activity_windows_are_written_once_when_closed(spark, tmp_path):
    texts = spark.createDataFrame([("s", " select 1 ")], "sql_id string, sql_text string")
    source, sink, ckpt, clock = (str(tmp_path / name) for name in ("source", "sink", "ckpt", "clock"))
    start = dt.datetime(2026, 3, 2, 10)

    def seen(*minutes):
        """Windows written after samples at these minutes arrived, as (hour, samples)."""
        rows = spark.createDataFrame([(start + dt.timedelta(minutes=m), 1, m, 5, 6, "s", 7) for m in minutes],
                                     "sample_time timestamp_ntz, instance_number long, sample_id long, session_id long, "
                                     "session_serial_no long, sql_id string, sql_plan_hash_value long")
        rows.coalesce(1).write.mode("append").parquet(source)
        activity.start_activity_stream(spark, source, texts, sink, ckpt, clock, lateness="30 minutes").awaitTermination()
        return sorted((r.window_start.hour, r.samples) for r in activity.read_activity(spark, sink).collect())

    assert seen(0, 10, 10, 70) == []  # 11:10 less half an hour is before 11:00
    assert seen(50, 70, 95) == [(10, 3)]  # a late sample counts, a repeated one doesn't
    assert seen(20, 100) == [(10, 3)]  # too late: the window is closed
    activity.close_windows(spark, clock, start + dt.timedelta(hours=2), "30 minutes")
    assert seen(101) == [(10, 3), (11, 4)]
    assert activity.read_activity(spark, sink).first().sql_text == " select 1 "


def test_activity_stream_on_repeats_and_missing_ids(spark, tmp_path):
    # Made-up samples: two sessions run one statement; some samples repeat, in one file or in the next, or lack an id.
    source, sink, ckpt, clock = (str(tmp_path / name) for name in ("source", "sink", "ckpt", "clock"))
    texts = spark.createDataFrame([("s", "select 1")], "sql_id string, sql_text string")
    start = dt.datetime(2026, 3, 2, 10, 0, 0, 123456)

    def arrive(*samples):
        rows = [(start + dt.timedelta(seconds=10 * n), 1, sample, session, None, sql, None, client)
                for n, sample, session, sql, client in samples]
        spark.createDataFrame(rows, "sample_time timestamp_ntz, instance_number long, sample_id long, session_id long, "
                                    "session_serial_no long, sql_id string, sql_plan_hash_value long, client_id string"
                              ).coalesce(1).write.mode("append").parquet(source)
        query = activity.start_activity_stream(spark, source, texts, sink, ckpt, clock)
        query.awaitTermination()
        return query._jsq.explainInternal(False)

    first = [(n, n, session, "s", f"c{session}") for n in range(100) for session in (1, 2)]
    plan = arrive(*first, *first[:50])
    shuffled = re.search(r"StreamingDeduplicate.*?Exchange.*?LocalTableScan <empty>, \[(.*?)\]", plan, re.DOTALL)[1]
    assert "event_ts" in shuffled and "sample_time" not in shuffled  # the same time isn't sent twice
    arrive(*first[50:], (100, None, 1, "s", None), (101, None, 1, "s", None), (102, 102, None, None, None))
    activity.close_windows(spark, clock, start + dt.timedelta(hours=1))
    activity.start_activity_stream(spark, source, texts, sink, ckpt, clock).awaitTermination()
    got = {r.sql_id: (r.samples, r.load, (r.last_sample_time - start).total_seconds(), r.client_id, r.sql_text)
           for r in activity.read_activity(spark, sink).collect()}
    assert got == {"s": (202, 40.4, 1010, "c2", "select 1"), None: (1, 0.2, 1020, None, None)}


def test_dml_delta_stream_restart_emits_nothing_twice(spark, sf001):
    scratch = _scratch()
    caps = read_table(spark, sf001, "mod_captures")
    source = os.path.join(scratch, "source")
    caps.coalesce(1).write.parquet(source)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    dml.start_dml_delta_stream(spark, source, sink, ckpt).awaitTermination()
    once = dml.read_deltas(spark, sink)
    expected = duckdb_result(check_sql("dml_delta_stream"), sf001)
    assert_same_rows(once, expected)
    dml.start_dml_delta_stream(spark, source, sink, ckpt).awaitTermination()
    assert dml.read_deltas(spark, sink).count() == len(expected)


def test_dml_delta_stream_skips_late_and_repeated_captures(spark, sf001):
    scratch = _scratch()
    caps = read_table(spark, sf001, "mod_captures")
    source = os.path.join(scratch, "source")
    early = caps.where(F.dayofmonth("timestamp") <= 5)
    late = caps.where(F.dayofmonth("timestamp") > 5)
    late.coalesce(1).write.parquet(os.path.join(source, "a"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    dml.start_dml_delta_stream(spark, os.path.join(source, "a"), sink, ckpt).awaitTermination()
    n = dml.read_deltas(spark, sink).count()
    early.coalesce(1).write.parquet(os.path.join(source, "a", "older"))
    q = dml.start_dml_delta_stream(spark, os.path.join(source, "a"), sink, ckpt)
    q.awaitTermination()
    # captures older than each table's state yield nothing
    assert dml.read_deltas(spark, sink).count() == n


def test_dml_delta_stream_goes_on_from_the_last_capture(spark, sf001):
    scratch = _scratch()
    caps = read_table(spark, sf001, "mod_captures")
    source, sink, ckpt = (os.path.join(scratch, name) for name in ("source", "sink", "ckpt"))
    for part in (F.dayofmonth("timestamp") <= 5, F.dayofmonth("timestamp") > 5):
        caps.where(part).coalesce(1).write.mode("append").parquet(source)
        dml.start_dml_delta_stream(spark, source, sink, ckpt).awaitTermination()
    assert_same_rows(dml.read_deltas(spark, sink), duckdb_result(check_sql("dml_delta_stream"), sf001))


def test_dml_delta_stream_on_missing_repeated_and_late_captures(spark, tmp_path):
    # Made-up captures, as (table, hour, inserts, updates, deletes).
    source, sink, ckpt = (str(tmp_path / name) for name in ("source", "sink", "ckpt"))
    big = 2 ** 60 + 1

    def deltas(*captures):
        rows = [("o" if table else None, table, hour and start + dt.timedelta(hours=hour), *counts)
                for table, hour, *counts in captures]
        spark.createDataFrame(rows, "table_owner string, table_name string, timestamp timestamp_ntz, inserts long, "
                                    "updates long, deletes long").coalesce(1).write.mode("append").parquet(source)
        dml.start_dml_delta_stream(spark, source, sink, ckpt).awaitTermination()
        return {(r.table_name, (r.capture_time - start) / dt.timedelta(hours=1)): tuple(r)[4:]
                for r in dml.read_deltas(spark, sink).collect()}

    start = dt.datetime(2026, 3, 2)
    first = deltas(("t", 2, 7, 1, 0), ("t", 1, big, 1, 1), ("t", 1, big, 1, 1), ("t", 2, 5, None, 0), ("t", None, 1, 1, 1),
                   (None, 1, 1, 1, 1), (None, 1.125, 3, 1, 1), ("one", 1, 1, 1, 1), ("none", None, 1, 1, 1))
    assert first == {("t", 2): (5 - big, None, -1, 1.0), (None, 1.125): (2, 0, 0, 0.13)}
    both = deltas(("t", 2, 1, 1, 1), ("t", 1.5, 1, 1, 1), ("t", 4, 6, 3, 2), ("one", 2, None, 1, 2), ("none", 3, 1, 1, 1))
    assert both == first | {("t", 4): (1, None, 2, 2.0), ("one", 2): (None, 0, 1, 1.0)}


def test_telemetry_load_is_idempotent_and_quarantines(spark, data_root):
    base = os.path.join(data_root, "odd")
    out = _scratch()
    src = os.path.join(base, "session_samples.parquet")
    curated_path, quarantine_path = curate.load_table(spark, src, out)
    first = sorted(map(tuple, curate.read_curated(spark, curated_path).collect()), key=repr)
    curate.load_table(spark, src, out)
    again = curate.read_curated(spark, curated_path)
    assert sorted(map(tuple, again.collect()), key=repr) == first
    expected = duckdb_result(check_sql("telemetry_load"), base)
    assert_same_rows(again, expected)
    q = curate.read_quarantine(spark, quarantine_path)
    assert q.where(F.col("reason").isNull()).count() == 0


def test_quarantine_names_missing_keys(spark):
    # made-up rows: one valid, one without a session id, one with only blanks in text
    schema = "sample_time timestamp_ntz, instance_number long, sample_id long, session_id long, " \
             "session_serial_no long, module string"
    rows = [(None, 1, 1, 1, 1, "m"), (None, 1, 2, None, 1, "m")]
    df = spark.createDataFrame(rows, schema).withColumn(
        "sample_time", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz"))
    df = df.union(spark.createDataFrame([(None, 1, 3, 3, 3, " \t")], schema).withColumn(
        "sample_time", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz")))
    curated, quarantine = curate.split_valid(df, "session_samples")
    assert sorted(r.sample_id for r in curated.collect()) == [1, 3]
    assert [r.module for r in curated.where("sample_id = 3").collect()] == [None]
    assert [r.reason for r in quarantine.collect()] == ["missing session_id"]


@pytest.mark.parametrize("split", ["day", "whole"])
def test_capture_log_ignores_redelivery_and_split(spark, sf001, split):
    caps = read_table(spark, sf001, "mod_captures")
    log = os.path.join(_scratch(), "log")
    if split == "day":
        capture_log.backfill_log(spark, caps, log)
    else:
        capture_log.append_captures(spark, caps, log)
    capture_log.append_captures(spark, caps.where(F.dayofmonth("capture_time") == 4), log)
    got = capture_log.capture_log(spark, log)
    expected = duckdb_result(check_sql("modification_capture"), sf001)
    assert_same_rows(got, expected)


def test_overlapping_attempts_at_one_batch_count_once(spark, sf001, tmp_path):
    caps = read_table(spark, sf001, "mod_captures")
    log, name = str(tmp_path / "log"), capture_log.batch_id(caps)
    assert name == capture_log.batch_id(caps.repartition(5)) != capture_log.batch_id(caps.limit(9))
    for _ in range(2):  # both attempts start before either is committed
        capture_log.write_attempt(spark, caps, log, name)
    capture_log.append_captures(spark, caps, log)
    assert capture_log.commits(spark, log).count() == 2
    # An attempt that was stopped before its commit record leaves rows that nobody reads.
    caps.limit(5).withColumns({"inserts": F.lit(-1), "capture_day": F.to_date("capture_time")}).write.partitionBy(
        "capture_day").parquet(f"{log}/rows/batch=stopped/attempt=a")
    assert capture_log.read_log(spark, log).count() == caps.distinct().count()
    assert_same_rows(capture_log.capture_log(spark, log), duckdb_result(check_sql("modification_capture"), sf001))
    capture_log.append_captures(spark, caps.limit(0), log)
    assert capture_log.commits(spark, log).count() == 2


def test_capture_log_table_filter(spark, sf001):
    caps = read_table(spark, sf001, "mod_captures")
    owner, name = caps.select("table_owner", "table_name").orderBy("table_owner", "table_name").first()
    log = os.path.join(_scratch(), "log")
    capture_log.append_captures(spark, caps, log, tables=[(owner, name)])
    got = capture_log.capture_log(spark, log)
    assert got.where((F.col("table_owner") != owner) | (F.col("table_name") != name)).count() == 0
    assert got.count() == caps.where((F.col("table_owner") == owner)
                                     & (F.col("table_name") == name)).distinct().count()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_unreadable_values_are_quarantined_with_their_text(spark, tmp_path, fmt):
    source = tmp_path / "in"
    source.mkdir()
    # Made up for the test: a good row, a word for a number, a time that is none, and a missing key.
    rows = [("2026-03-02 10:00:00", "1", "1", "5"), ("2026-03-02 10:00:00", "1", "2", "many"),
            ("yesterday", "1", "3", "5"), ("2026-03-02 10:00:00", "", "4", "5")]
    names = ["begin_time", "instance_number", "undoblks", "txncount"]
    if fmt == "csv":
        columns = [f.name for f in SCHEMAS["undo_intervals"].fields]
        lines = [",".join(columns)] + [",".join(dict(zip(names, r)).get(c, "") for c in columns) for r in rows]
    else:
        lines = ["{" + ",".join(f'"{n}":' + (v if v.isdigit() else f'"{v}"') for n, v in zip(names, r) if v) + "}" for r in rows]
    (source / f"part.{fmt}").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        curated, quarantine = curate.load_table(spark, str(source), str(tmp_path / "out"), "undo_intervals", fmt)
        assert [r.undoblks for r in curate.read_curated(spark, curated, "undo_intervals").collect()] == [1]
        bad = curate.read_quarantine(spark, quarantine, "undo_intervals").collect()
        assert sorted((r.reason, r.raw_text) for r in bad if r.raw_text) == sorted(
            ("unreadable value", line) for line in lines if "many" in line or "yesterday" in line)
        assert [r.undoblks for r in bad if r.reason == "missing instance_number"] == [4] and len(bad) == 3


def test_an_empty_export_gives_an_empty_table(spark, tmp_path):
    for name, fmt in (("none", "parquet"), ("none", "csv")):
        source = tmp_path / name
        source.mkdir(exist_ok=True)
        curated, quarantine = curate.load_table(spark, str(source), str(tmp_path / fmt), fmt=fmt)
        assert curate.read_curated(spark, curated).schema == SCHEMAS["session_samples"]
        assert curate.read_curated(spark, curated).isEmpty() and curate.read_quarantine(spark, quarantine).isEmpty()


def test_a_new_day_merges_into_stored_distinct_values(spark, sf001):
    samples = read_table(spark, sf001, "session_samples")
    first, later = samples.where("sample_time < '2026-03-04'"), samples.where("sample_time >= '2026-03-04'")
    merged = workload.merged_values(workload.column_values(first), workload.column_values(later))
    assert_same_rows(workload.distinct_counts(merged), duckdb_result(check_sql("column_stats"), sf001))
    odd = spark.createDataFrame([(-5, "a"), (0, "A"), (40_000, "a "), (2**62, None), (None, "a"), (0, "a")], "n long, s string")
    got = workload.column_stats(odd, [("n",), ("s",), ("n", "s")]).collect()
    assert {r.column_group: r.distinct_count for r in got} == {"n": 4, "s": 3, "n,s": 4}


def test_loading_a_grown_folder_adds_only_new_rows(spark, sf0001):
    scratch = _scratch()
    samples = read_table(spark, sf0001, "session_samples")
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    samples.where("session_id % 2 = 0").write.parquet(source)
    curate.load_table(spark, source, out)
    samples.where("session_id % 3 = 0").write.mode("append").parquet(source)
    for _ in range(2):
        path, _ = curate.load_table(spark, source, out)
    got = curate.read_curated(spark, path)
    expected = curate.normalise(samples.where("session_id % 2 = 0 or session_id % 3 = 0")).distinct()
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()


def test_streams_read_a_folder_of_part_files(spark, sf0001):
    from dbpulse import runners
    folder = _scratch()
    for name in ("session_samples", "sql_texts", "mod_captures"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for stream in (runners.activity_stream, runners.dml_delta_stream):
        got, expected = stream(spark, folder), stream(spark, sf0001)
        assert got.count() == expected.count() > 0


def test_weekly_digest_covers_the_latest_week(spark, sf0001):
    from dbpulse.jobs import digest
    from dbpulse.sources.tables import Telemetry
    t = Telemetry(spark, sf0001)
    first, last = digest.latest_week(t)
    assert (last - first).days == 7 and last == t.session_samples.agg(F.max("sample_time")).first()[0]


def test_weekly_digest_lists_every_report_and_reruns_in_place(spark, sf001):
    from dbpulse.jobs import digest
    from dbpulse.sources.tables import Telemetry

    out = os.path.join(_scratch(), "digest")
    first = {r.report: r.rows for r in digest.run_weekly_digest(spark, sf001, out).collect()}
    expected = {name: df.count() for name, df in digest.weekly_reports(Telemetry(spark, sf001)).items()}
    assert first == expected
    again = {r.report: r.rows for r in digest.run_weekly_digest(spark, sf001, out, parallel=1).collect()}
    assert again == expected
    assert sorted(os.listdir(out)) == sorted(digest.REPORTS)
