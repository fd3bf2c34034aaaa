"""Physical-plan properties of the batch reports, and ordering of ranked output."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dbpulse import runners
from dbpulse.operators import workload
from dbpulse.sources.tables import Telemetry

BATCH = ["top_sql", "plan_history", "long_running_sql", "executions", "table_workload",
         "index_workload", "top_objects", "object_read_share", "current_activity", "client_activity",
         "plan_line_timeline", "memory_growth", "execution_profile", "plan_regressions",
         "approx_statement_activity", "column_stats", "bind_history", "inline_binds", "top_blockers",
         "lock_history", "session_overview", "session_memory", "process_memory",
         "sessions_running", "undo_by_statement", "undo_by_hour", "undo_interval_list",
         "segment_reads", "segment_growth", "wait_distribution", "read_latency",
         "read_latency_deltas", "unused_indexes", "dml_rates", "segment_sizes", "stats_freshness",
         "plan_listing", "plan_misestimates", "wait_event_share", "metric_series", "space_usage",
         "reclaimable_space", "rows_at", "resolve_sql_text", "active_session_load", "top_events",
         "top_sessions", "hourly_top_sql", "plan_line_hotspots",
         "full_scans", "slow_hours", "statement_dossier"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_cartesian_product_or_python_udf(spark, sf0001, name):
    plan = _plan(getattr(runners, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _scans(df) -> list[tuple[str, set[str], str]]:
    """(table, columns read, pushed filters) of every Parquet scan, from the formatted plan."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    out = []
    for block in text.getvalue().split("\n\n"):
        if not re.match(r"\(\d+\) Scan parquet", block.strip()):
            continue
        table = re.search(r"Location: .*/(\w+)\.parquet", block).group(1)
        schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
        pushed = re.search(r"PushedFilters: (\[.*\])", block)
        cols = {c.split(":")[0] for c in schema.split(",")}
        out.append((table, cols, pushed.group(1) if pushed else ""))
    return out


def test_columns_are_pruned_at_the_scan(spark, sf0001):
    scans = {t: cols for t, cols, _ in _scans(runners.top_sql(spark, sf0001))}
    assert scans["sql_texts"] == {"sql_id", "sql_text"}
    assert scans["snap_calendar"] == {"snap_id", "instance_number", "begin_interval_time"}
    assert {"sql_id", "elapsed_time_delta"} <= scans["sqlstat_deltas"]
    assert not {"optimizer_cost", "module", "io_offload_elig_bytes_delta"} & scans["sqlstat_deltas"]


def test_filters_reach_the_scan(spark, sf0001):
    cal = [p for t, _, p in _scans(runners.segment_reads(spark, sf0001)) if t == "snap_calendar"]
    assert cal and all("EqualTo(instance_number,2)" in p for p in cal)
    t = Telemetry(spark, sf0001)
    df = workload.long_running_sql(t.session_samples, t.sql_texts, period=("2026-03-03", "2026-03-04"))
    samples = [p for name, _, p in _scans(df) if name == "session_samples"]
    assert samples and all("GreaterThanOrEqual(sample_time" in p and "LessThanOrEqual(sample_time" in p
                           for p in samples)


def test_top_sql_is_ranked_and_bounded(spark, sf001):
    rows = runners.top_sql(spark, sf001).collect()
    assert len(rows) == 15
    assert [r["rank"] for r in rows] == list(range(1, 16))
    secs = [r.elapsed_s for r in rows]
    assert secs == sorted(secs, reverse=True)


def test_top_sql_never_shuffles_the_texts(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runners.top_sql(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_blockers_filters_blockers_before_any_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(runners.top_blockers(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    found = re.search(r"BroadcastHashJoin \[bucket#.*?LeftSemi(.*?)FileScan parquet \[([^\]]*)", plan, re.DOTALL)
    assert found and "Exchange" not in found[1] and "client_id" in found[2]


def test_top_sessions_total_is_not_a_window_over_sessions(spark, sf0001):
    plan = _plan(runners.top_sessions(spark, sf0001))
    assert "Window [" not in plan and "Subquery" in plan


def test_text_that_is_only_in_the_cursor_cache_is_found(spark, sf001):
    t = Telemetry(spark, sf001)
    archived = {r.sql_id for r in t.sql_texts.where("sql_text is not null").collect()}
    cached = {}
    for r in t.cursors.where("sql_text is not null").collect():
        cached.setdefault(r.sql_id, set()).add(r.sql_text.strip(" \t"))
    found = [r for r in runners.resolve_sql_text(spark, sf001).collect() if r.sql_id in cached.keys() - archived]
    assert found and all(r.source == "cursor" and r.sql_text in cached[r.sql_id] for r in found)
