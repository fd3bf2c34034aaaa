"""Reports over views the telemetry folders do not carry, on small made-up captures."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dbpulse.operators import cache, locks, space
from dbpulse.plans import lookup

T = dt.datetime(2026, 3, 8, 12, 0, 0)


def _sessions(spark):
    # made-up live-session capture for the test
    return spark.createDataFrame(
        [("A1", 1, 10, 100, "u1", "os1", "prog", "mod", "s1", "s0", 5, 6, 7, 8, "cl", "ACTIVE"),
         ("A2", 1, 11, 101, None, "os2", "prog", "mod", None, "s1", None, None, None, None, None,
          "INACTIVE")],
        "saddr string, instance_number long, sid long, serial_no long, username string, osuser string, "
        "program string, module string, sql_id string, prev_sql_id string, row_wait_obj_no long, "
        "row_wait_file_no long, row_wait_block_no long, row_wait_row_no long, client_identifier string, "
        "status string")


def _objects(spark):
    return spark.createDataFrame([(1, "APP", "ORDERS", "TABLE"), (2, "APP", "ITEMS", "TABLE")],
                                 "object_id long, owner string, object_name string, object_type string")


def test_locked_objects_and_details(spark):
    ol = spark.createDataFrame([(10, 1, 5, "u1", "os1"), (11, 2, 0, None, "os2")],
                               "session_id long, object_id long, xidsqn long, db_username string, "
                               "os_user_name string")
    cursors = spark.createDataFrame([("s1", 0, "select 1"), ("s1", 1, "select 1"), ("s0", 0, "x" * 300)],
                                    "sql_id string, child_number long, sql_text string")
    got = locks.locked_objects(ol, _objects(spark)).collect()
    assert [(r.session_id, r.object_name) for r in got] == [(10, "ORDERS")]
    d = locks.lock_details(ol, _objects(spark), _sessions(spark), cursors).collect()
    assert len(d) == 1 and d[0].sql_text == "select 1" and len(d[0].prev_sql_text) == 300
    assert (d[0].row_wait_obj_no, d[0].row_wait_row_no) == (5, 8)


def test_lock_holders_resolves_ids(spark):
    lk = spark.createDataFrame([(1, 10, "TO", 1, 2), (1, 11, "TX", 1, 2), (1, 10, "TO", 2, 1)],
                               "instance_number long, sid long, type string, id1 long, id2 long")
    got = locks.lock_holders(lk, _sessions(spark), _objects(spark), ["orders"]).collect()
    assert [(r.sid, r.id1_name, r.id2_name) for r in got] == [(10, "ORDERS", "ITEMS")]


def test_session_statistics_and_temp(spark):
    stats = spark.createDataFrame(
        [(1, 10, "STATISTIC", "reads", 5), (1, 10, "STATISTIC", "reads", 7), (1, 10, "STATISTIC", "gets", None),
         (1, 10, "STATISTIC", None, 3), (1, 10, "LOCK", None, None), (1, 11, "STATISTIC", "reads", 99),
         (2, 10, "STATISTIC", "reads", 50)],
        "instance_number long, sid long, kind string, display_name string, value long")
    got = [(r.display_name, r.value) for r in locks.session_statistics(stats, 1, 10).collect()]
    assert got == [("reads", 12), ("gets", None)]
    su = spark.createDataFrame([("A1", "U", "TEMP", "TEMPORARY", 2, 256)],
                               "session_addr string, user string, tablespace string, contents string, "
                               "extents long, blocks long")
    params = spark.createDataFrame([("db_block_size", "8192"), ("other", "x")], "name string, value string")
    t = locks.session_temp(su, _sessions(spark), params).first()
    assert t.sid_serial == "10,100" and t.mib == 2.0


def test_statement_origins_and_long_operations(spark):
    cursors = spark.createDataFrame(
        [("s1", "APP", "2026-03-05/10:00:00", " select 1 "), ("s2", "APP", "2025-11-01/10:00:00", "old")],
        "sql_id string, parsing_schema_name string, first_load_time string, sql_text string")
    samples = spark.createDataFrame([(T, "s1", "m1"), (T, "s1", "m1"), (T, "s2", "m2"), (T, "s1", None)],
                                    "sample_time timestamp_ntz, sql_id string, machine string")
    got = locks.statement_origins(cursors, samples).collect()
    assert [(r.sql_id, r.machine, r.sql_text) for r in got] == [("s1", "m1", "select 1")]
    ops = spark.createDataFrame([(1, "s1", T, 5, 10), (2, "s1", T + dt.timedelta(hours=1), 1, 0)],
                                "sid long, sql_id string, start_time timestamp_ntz, sofar long, totalwork long")
    got = locks.long_operations(ops, "s1").collect()
    assert [r.sid for r in got] == [2, 1] and got[1].pct_done == 50.0 and got[0].pct_done is None


def test_buffer_reports_and_metrics(spark):
    bc = spark.createDataFrame([(T, "ORDERS", 10, 2.0), (T, "ORDERS", 30, 4.0), (T, "ITEMS", 5, 0.0)],
                               "snap_date timestamp_ntz, obj_name string, blocks long, pct double")
    assert cache.buffer_share_series(bc, "ORDERS").first().pct == 3.0
    occ = {r.obj_name: r for r in cache.buffer_occupancy(bc).collect()}
    assert occ["ORDERS"].blocks == 40 and occ["ITEMS"].stddev_pct == 0.0
    ms = spark.createDataFrame([(T, T, 2, "Hit", 99.0), (T, T, 1, "Hit", 1.0)],
                               "begin_time timestamp_ntz, end_time timestamp_ntz, instance_number long, "
                               "metric_name string, average double")
    assert [r.average for r in cache.metric_series(ms, "Hit", 2).collect()] == [99.0]
    st = spark.createDataFrame([(T, "abc"), (T, " "), (T, "a ")], "snapshot_time timestamp_ntz, sql_id string")
    assert [r.sql_id for r in cache.storage_thread_history(st).collect()] == ["abc"]


def test_wait_event_share_total_after_exclusions(spark):
    ev = spark.createDataFrame([("a", "User I/O", 2.0, 300), ("b", "Idle", 5.0, 900), ("c", "Commit", 1.0, 100),
                                ("d", "Commit", 0.0, 50)],
                               "event string, wait_class string, average_wait double, time_waited_fg long")
    got = {r.event: r.pct for r in cache.wait_event_share(ev).collect()}
    assert got == {"a": 75.0, "c": 25.0}


def test_space_reports(spark):
    files = spark.createDataFrame([("USERS", 3 * 2 ** 20), ("USERS", 2 ** 20), ("EMPTY", 2 ** 20)],
                                  "tablespace_name string, bytes long")
    free = spark.createDataFrame([("USERS", 2 ** 20)], "tablespace_name string, bytes long")
    got = {r.tablespace_name: r for r in space.tablespace_usage(files, free).collect()}
    assert (got["USERS"].used_mib, got["USERS"].free_mib, got["USERS"].pct_free) == (3, 1, 25.0)
    assert got["EMPTY"].free_mib == 0 and got["EMPTY"].all_used_gib == 4 / 1024
    seg = spark.createDataFrame([("APP", "ORDERS", "TABLE", 4 * 2 ** 20, 2 ** 20, None, None, None)],
                                "segment_owner string, segment_name string, segment_type string, "
                                "allocated_space long, used_space long, reclaimable_space long, "
                                "chain_pcent double, recommendations string")
    assert space.reclaimable_space(seg, "APP").first().reclaimable_mib == 3.0
    assert space.space_usage(seg).first().alloc_pct_of_used == 400.0
    hist = spark.createDataFrame(
        [("APP", "ORDERS", T - dt.timedelta(days=2), 100, 10, 50),
         ("APP", "ORDERS", T, 200, 10, 51), ("APP", "ITEMS", T, 5, 1, 10)],
        "owner string, table_name string, stats_update_time timestamp_ntz, num_rows long, blocks long, "
        "avg_row_len long")
    as_of = space.stats_as_of(hist, T - dt.timedelta(days=1)).collect()
    assert [(r.table_name, r.num_rows) for r in as_of] == [("ORDERS", 100)]
    diff = {(r.table_name, r.statistic) for r in space.stats_diff(hist, T - dt.timedelta(days=1), T).collect()}
    assert ("ORDERS", "num_rows") in diff and ("ORDERS", "avg_row_len") not in diff
    assert ("ITEMS", "num_rows") in diff


def test_rows_at_round_trip(spark, sf0001):
    path = os.path.join(sf0001, "session_samples.parquet")
    everything = lookup.with_address(spark.read.parquet(path))
    back = lookup.rows_at(spark, path, everything)
    assert back.count() == everything.count()
    some = everything.where(F.col("blocking_session").isNotNull())
    assert lookup.rows_at(spark, path, some).exceptAll(some).count() == 0


def test_cumulative_distribution_uses_differences(spark, sf001):
    from dbpulse.operators import waits
    from dbpulse.sources.tables import read_table
    wh, cal = read_table(spark, sf001, "wait_histogram"), read_table(spark, sf001, "snap_calendar")
    plain = waits.wait_distribution(wh, cal)
    diffs = waits.wait_distribution(wh, cal, cumulative=True)
    assert plain.count() >= diffs.count() > 0
    a = {r.hour: r.single_block_ms for r in waits.read_latency(wh, cal, cumulative=True).collect()}
    b = {r.hour: r.single_block_ms for r in waits.read_latency_deltas(wh, cal).collect()}
    assert a == b


def test_tablespace_without_a_name_keeps_its_free_space(spark):
    files = spark.createDataFrame([(None, 4 * 2 ** 20), ("USERS", 2 ** 20)], "tablespace_name string, bytes long")
    free = spark.createDataFrame([(None, 2 ** 20)], "tablespace_name string, bytes long")
    got = {r.tablespace_name: r for r in space.tablespace_usage(files, free).collect()}
    assert (got[None].used_mib, got[None].free_mib, got[None].pct_free) == (3, 1, 25.0)
    assert got["USERS"].free_mib == 0 and got["USERS"].all_used_gib == 4 / 1024


def test_lock_details_match_sessions_on_instance_when_given(spark):
    # made-up locks gathered across two instances: sid 10 exists only on instance 1
    ol = spark.createDataFrame([(1, 10, 1, 5, "u1", "os1"), (2, 10, 2, 5, "u9", "os9")],
                               "instance_number long, session_id long, object_id long, xidsqn long, "
                               "db_username string, os_user_name string")
    cursors = spark.createDataFrame([("s1", 0, "select 1")], "sql_id string, child_number long, sql_text string")
    d = locks.lock_details(ol, _objects(spark), _sessions(spark), cursors).collect()
    assert [(r.session_id, r.object_name, r.sql_text) for r in d] == [(10, "ORDERS", "select 1")]


def test_lock_holders_take_a_name_as_a_column(spark):
    lk = spark.createDataFrame([(1, 10, "TM", 1, 0), (1, 11, "TM", 2, 0)],
                               "instance_number long, sid long, type string, id1 long, id2 long")
    got = locks.lock_holders(lk, _sessions(spark), _objects(spark), F.lit("items"), "TM").collect()
    assert [(r.sid, r.id1_name, r.id2_name) for r in got] == [(11, "ITEMS", None)]


def test_stats_as_of_takes_a_time_column(spark):
    hist = spark.createDataFrame(
        [("APP", "ORDERS", T - dt.timedelta(days=2), 100, 10, 50), ("APP", "ORDERS", T, 200, 10, 51)],
        "owner string, table_name string, stats_update_time timestamp_ntz, num_rows long, blocks long, "
        "avg_row_len long")
    latest = hist.select(F.max("stats_update_time")).scalar()
    assert [r.num_rows for r in space.stats_as_of(hist, latest).collect()] == [200]
