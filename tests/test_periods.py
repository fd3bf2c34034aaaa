"""Joins on time against hand-made cases: undo of open transactions, versions in force, sizes of partitions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dbpulse.operators import locks, periods, space
from dbpulse.plans import lookup

DAY = dt.datetime(2026, 3, 2)


def _at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def _details(spark, rows):
    return spark.createDataFrame(rows, "instance_number long, sid long, kind string, type string, id1 long, xidsqn long, "
                                       "name string, value long")


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "instance_number long, sid long, serial_no long, username string, type string, "
                                       "prev_exec_start timestamp_ntz, sql_exec_start timestamp_ntz, "
                                       "logon_time timestamp_ntz, capture_time timestamp_ntz")


def _intervals(spark, rows):
    return spark.createDataFrame(rows, "instance_number long, begin_time timestamp_ntz, end_time timestamp_ntz, undoblks long")


def test_undo_of_an_open_transaction_is_bounded_by_session_and_instance(spark):
    details = _details(spark, [
        (1, 10, "LOCK", "TX", 7, 100, None, None), (1, 11, "LOCK", "TX", 8, 101, None, None),
        (1, 12, "LOCK", "TX", 9, 0, None, None),  # still waits for its lock
        (1, 13, "LOCK", "TM", 9, 102, None, None), (2, 10, "LOCK", "TX", 7, 100, None, None),
        (1, 10, "STATISTIC", None, None, None, "undo bytes written", 8192 * 5000),
        (1, 11, "STATISTIC", None, None, None, "undo bytes written", 8192 * 3),
        (1, 10, "STATISTIC", None, None, None, "physical reads", 40),
        (1, 10, "STATISTIC", None, None, None, "session logical reads", None)])
    sessions = _sessions(spark, [
        (1, 10, 1, "APP", "USER", _at(1.5), _at(2.25), _at(0), _at(4)),
        (1, 11, 2, None, "BACKGROUND", None, None, _at(-500), _at(4)),
        (2, 10, 3, "APP", "USER", None, _at(3.5), _at(0), _at(4))])
    intervals = _intervals(spark, [(1, _at(i / 2 + 0.25), _at(i / 2 + 0.75), 100) for i in range(-2, 10)] + [
        (3, _at(0), _at(9), 999)])
    rows = {(r.instance_number, r.sid): r for r in locks.session_undo(details, sessions, intervals).collect()}
    assert set(rows) == {(1, 10), (1, 11), (2, 10)}
    mine = rows[1, 10]
    assert mine.opened_est == _at(1.5) and (mine.logical_reads_est, mine.physical_reads_est) == (None, 40)
    assert abs(mine.undo_blocks_est - 500) < 1e-9  # 2.5 hours at 200 blocks an hour, the first and last interval in part
    assert rows[1, 11].undo_blocks_est == 3 and rows[1, 11].recursive_est and not mine.recursive_est
    assert rows[2, 10].undo_blocks_est is None  # neither a statistic nor an interval
    assert [r.sid for r in locks.session_undo(details, sessions, intervals, sid=11).collect()] == [11]
    assert locks.session_undo(details.limit(0), sessions, intervals).count() == 0
    assert locks.session_undo(details, sessions, intervals.limit(0)).count() == 3


def test_shared_time_equals_every_pair_compared(spark):
    spans = [(1, _at(i * 0.7), _at(i * 0.7 + i % 5)) for i in range(12)]
    facts = [(1, _at(i * 0.4), _at(i * 0.4 + 0.4 * (1 + i % 3)), i) for i in range(30)]
    found = periods.shared_time(
        spark.createDataFrame([(*s, i) for i, s in enumerate(spans)],
                              "instance_number long, begin_time timestamp_ntz, end_time timestamp_ntz, span long"),
        _intervals(spark, facts), ["instance_number"]).groupBy("span", "undoblks").agg(F.sum("share").alias("share"))
    expected = {}
    for i, (_, begin, end) in enumerate(spans):
        for _, start, stop, n in facts:
            if min(end, stop) > max(begin, start):
                expected[i, n] = (min(end, stop) - max(begin, start)) / (stop - start)
    got = {(r.span, r.undoblks): r.share for r in found.collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_version_in_force_at_ties_and_before_the_first(spark):
    versions = spark.createDataFrame([("t", _at(1), 10), ("t", _at(5), None), ("t", _at(9), 30), ("u", _at(1), 99)],
                                     "name string, since timestamp_ntz, rows long")
    moments = spark.createDataFrame([("t", _at(h), h) for h in (0, 1, 4, 5, 8, 9, 20)] + [("t", _at(4), 4), ("v", _at(4), 7)],
                                    "name string, at timestamp_ntz, hour long")
    got = sorted((r.name, r.hour, r.version and (r.version.since, r.version["rows"])) for r in
                 periods.in_force(moments, versions, ["name"], "at", "since").collect())
    first, second, third = (_at(1), 10), (_at(5), None), (_at(9), 30)
    assert got == [("t", 0, None), ("t", 1, first), ("t", 4, first), ("t", 4, first), ("t", 5, second), ("t", 8, second),
                   ("t", 9, third), ("t", 20, third), ("v", 7, None)]


def test_statistics_of_a_plan_are_those_when_it_appeared(spark):
    history = spark.createDataFrame([("o", "t", _at(1), 10, 1, 1), ("o", "t", _at(6), 20, 2, 1)],
                                    "owner string, table_name string, stats_update_time timestamp_ntz, num_rows long, "
                                    "blocks long, avg_row_len long")
    plans = spark.createDataFrame([("s", 1, _at(0), None, None, "o", "t"), ("s", 2, _at(6), 1, _at(0), "o", "t"),
                                   ("s", 3, _at(8), 2, _at(6), "o", "t")],
                                  "sql_id string, plan_hash_value long, appeared timestamp_ntz, previous_plan long, "
                                  "previous_appeared timestamp_ntz, owner string, table_name string")
    assert {r.plan_hash_value: r.num_rows for r in space.plan_statistics(plans, history).collect()} == {1: None, 2: 20, 3: 20}
    causes = space.plan_change_causes(plans, history).collect()  # nothing was gathered between plans 2 and 3
    assert [(r.plan_hash_value, r.gathered, r.num_rows_before, r.num_rows) for r in causes] == [(2, _at(6), None, 20)]


def test_partition_sizes_come_from_files_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(1000).withColumns({"day": F.col("id") % 3, "part": F.lit("a"), "text": F.repeat(F.lit("x"), 50)})
    rows.repartition(4).write.partitionBy("day", "part").parquet(path)
    sizes = space.subpartition_sizes(spark.read.parquet(path), ["day", "part"], block_size=512)
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan
    got = sizes.collect()
    assert [(r.day, r.num_rows, r.files) for r in got] == [(0, 334, 4), (1, 333, 4), (2, 333, 4)]
    for r in got:
        folder = os.path.join(path, f"day={r.day}", "part=a")
        stored = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")]
        assert r.mib == sum(-(-size // 512) * 512 for size in stored) / 2**20


def test_rows_at_opens_only_the_files_named(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(2000).repartition(20).write.parquet(path)
    stored = lookup.with_address(spark.read.parquet(path))
    file = stored.select(F.min("file_path")).first()[0]
    wanted = stored.where((F.col("file_path") == file) & (F.col("row_index") % 7 == 0))
    found = lookup.rows_at(spark, path, wanted)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    scans, todo = [], [found._jdf.queryExecution().executedPlan()]
    found.collect()
    while todo:
        node = todo.pop()
        if "FileSourceScan" in node.getClass().getSimpleName():
            scans.append(node)
        if "AdaptiveSparkPlan" in node.getClass().getSimpleName():
            todo.append(node.executedPlan())
        if "QueryStage" in node.getClass().getSimpleName():
            todo.append(node.plan())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    read = [scan.metrics().apply("numFiles").value() for scan in scans]
    assert max(read) == 1  # of 20
    assert lookup.rows_at(spark, path, wanted.limit(0)).count() == 0


def test_rows_at_moves_addresses_instead_of_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(20_000).withColumn("block", F.repeat(F.lit("x"), 9)).repartition(2).write.parquet(path)
    stored = lookup.with_address(spark.read.parquet(path))
    places = [0, 1, 63, 64, 4095, 4096, 8191, 9000]
    wanted = stored.where(F.col("row_index").isin(places)).select("file_path", "row_index")
    file = stored.select(F.min("file_path")).first()[0]
    nowhere = spark.createDataFrame([(file, -1), (file, None), (None, 5), (file, 10**7), ("none", 7)],
                                    "file_path string, row_index long")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the addresses were many
    try:
        found = lookup.rows_at(spark, path, wanted.union(wanted).union(nowhere))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = found.collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got)) == sorted(map(tuple, stored.where(F.col("row_index").isin(places)).collect()))
    assert len(got) == 16 and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
