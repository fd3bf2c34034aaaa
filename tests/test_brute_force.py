"""Reports without check SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from dbpulse import runners
from dbpulse.operators import sessions, workload


def _walk(rows: dict, key: tuple):
    """Follow blocker links from one waiting row; (root, depth, in_cycle)."""
    inst, sample, sid, ser = key
    r = rows[key]
    seen = {(sid, ser)}
    cur = (int(r["blocking_session"]), int(r["blocking_session_serial_no"]))
    depth = 1
    while True:
        if cur in seen:
            return None, None, True
        seen.add(cur)
        nxt = rows.get((inst, sample) + cur)
        if nxt is None or pd.isna(nxt["blocking_session"]) or pd.isna(nxt["blocking_session_serial_no"]):
            return cur, depth, False
        cur = (int(nxt["blocking_session"]), int(nxt["blocking_session_serial_no"]))
        depth += 1


def _expected_chains(pdf: pd.DataFrame) -> dict:
    rows = {(r.instance_number, r.sample_id, r.session_id, r.session_serial_no): r._asdict()
            for r in pdf.itertuples(index=False)}
    out = {}
    for k, r in rows.items():
        if pd.isna(r["blocking_session"]) or pd.isna(r["blocking_session_serial_no"]):
            continue
        out[k] = _walk(rows, k)
    return out


def _got_chains(df) -> dict:
    return {(r.instance_number, r.sample_id, r.session_id, r.session_serial_no):
            ((r.root_session, r.root_serial_no) if not r.in_cycle else None,
             r.depth, bool(r.in_cycle)) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocking_chains_match_a_plain_walk(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pdf = duckdb.sql(
        "SELECT DISTINCT instance_number, sample_id, session_id, session_serial_no, "
        f"blocking_session, blocking_session_serial_no FROM '{base}/session_samples.parquet'").df()
    assert _got_chains(runners.blocking_chains(spark, base)) == _expected_chains(pdf)


def test_blocking_chains_small_cases(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    # made-up tick: 1 -> 2 -> 3 (3 unblocked), 4 -> 9 (9 has no row), 5 <-> 6 loop, 7 -> 5 runs into it
    links = {1: 2, 2: 3, 3: None, 4: 9, 5: 6, 6: 5, 7: 5, 8: 8}
    rows = [(t, 1, 100, 1, s, 1, b, 1 if b is not None else None) for s, b in links.items()]
    cols = ("sample_time timestamp_ntz, snap_id long, sample_id long, instance_number long, "
            "session_id long, session_serial_no long, blocking_session long, "
            "blocking_session_serial_no long")
    got = _got_chains(sessions.blocking_chains(spark.createDataFrame(rows + rows[:2], cols)))
    def k(s):
        return (1, 100, s, 1)

    assert got[k(1)] == ((3, 1), 2, False)
    assert got[k(2)] == ((3, 1), 1, False)
    assert got[k(4)] == ((9, 1), 1, False)
    assert got[k(5)] == (None, None, True) and got[k(6)] == (None, None, True)
    assert got[k(7)] == (None, None, True)
    assert got[k(8)] == (None, None, True)
    assert k(3) not in got


def _inline(text: str, binds: list[tuple]) -> str:
    for _, name, value in binds:
        text = text.replace(name + " ", "'" + ("" if value is None else value) + "' ")
    return text


def _expected_inline(texts: pd.DataFrame, caps: pd.DataFrame) -> dict:
    caps = caps.copy()
    caps["lc"] = caps["last_captured"]
    winners = {}
    for (sql_id, name), g in caps.groupby(["sql_id", "name"], dropna=False):
        g = g.assign(v_null=g["value_string"].isna())
        g = g.sort_values(["lc", "snap_id", "v_null", "value_string"],
                          ascending=[False, False, False, True], na_position="last", kind="mergesort")
        top = g.iloc[0]
        winners.setdefault(sql_id, []).append(
            (top["lc"], name, None if pd.isna(top["value_string"]) else top["value_string"]))
    out = {}
    for r in texts.itertuples(index=False):
        binds = winners.get(r.sql_id, [])
        binds.sort(key=lambda b: (-(b[0].value if not pd.isna(b[0]) else -2 ** 62), b[1]))
        out[r.sql_id] = _inline(r.sql_text, binds)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inline_binds_match_sequential_replacement(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    texts = duckdb.sql(f"SELECT sql_id, sql_text FROM '{base}/sql_texts.parquet'").df()
    caps = duckdb.sql(f"SELECT * FROM '{base}/bind_captures.parquet'").df()
    got = {r.sql_id: r.sql_text for r in runners.inline_binds(spark, base).collect()}
    assert got == _expected_inline(texts, caps)


def test_inline_binds_placeholder_rules(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    # made-up statement and captures for the test
    texts = spark.createDataFrame([("a", "select :1 , :10 from t where x = (:1) and y = :2 ")],
                                  "sql_id string, sql_text string")
    caps = spark.createDataFrame(
        [(1, "a", ":1", 1, "NUMBER", "YES", t, "7"), (2, "a", ":1", 1, "NUMBER", "YES", t, "8"),
         (1, "a", ":2", 2, "VARCHAR2", "YES", t, None), (1, "a", ":10", 3, "NUMBER", "YES", t, "x")],
        "snap_id long, sql_id string, name string, position long, datatype_string string, "
        "was_captured string, last_captured timestamp_ntz, value_string string")
    got = workload.inline_binds(texts, caps).first().sql_text
    assert got == "select '8' , 'x' from t where x = (:1) and y = '' "


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approximate_counts_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = duckdb.sql(f"""
        WITH s AS (SELECT DISTINCT * FROM '{base}/session_samples.parquet' WHERE sql_id IS NOT NULL)
        SELECT sql_id, count(*) AS samples,
               count(DISTINCT (instance_number, session_id, session_serial_no)) AS sessions,
               count(DISTINCT (instance_number, session_id, session_serial_no, sql_exec_id,
                               coalesce(CAST(sql_exec_start AS VARCHAR), 'none')))
                 FILTER (WHERE sql_exec_id IS NOT NULL) AS execs
        FROM s GROUP BY sql_id""").df().set_index("sql_id")
    got = runners.approx_statement_activity(spark, base).toPandas().set_index("sql_id")
    assert set(got.index) == set(exact.index)
    for sql_id, r in got.iterrows():
        e = exact.loc[sql_id]
        assert r.samples == e.samples
        for a, x in ((r.approx_sessions, e.sessions), (r.approx_executions, e.execs)):
            assert (a == 0) if x == 0 else abs(a - x) <= 0.05 * x, (sql_id, a, x)


def test_top_events_small_cases(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    # made-up samples: (sample_id, session_id, state, event, class, sql_id)
    rows = [
        (1, 1, "ON CPU", None, None, "b"), (2, 1, "ON CPU", None, None, "a"),
        (3, 1, "ON CPU", None, None, None), (4, 1, "ON CPU", None, None, None),
        (1, 2, "WAITING", "db file sequential read", "User I/O", "c"),
        (2, 2, "WAITING", "db file sequential read", "User I/O", "c"),
        (2, 2, "WAITING", "db file sequential read", "User I/O", "c"),
        (3, 2, "WAITING", None, None, "d"),
    ]
    data = [(t + dt.timedelta(seconds=10 * s), 1, s, 1, sid, 1, st, ev, wc, q) for s, sid, st, ev, wc, q in rows]
    cols = ("sample_time timestamp_ntz, snap_id long, sample_id long, instance_number long, session_id long, "
            "session_serial_no long, session_state string, event string, wait_class string, sql_id string")
    got = [tuple(r) for r in workload.top_events(spark.createDataFrame(data, cols)).collect()]
    assert got == [
        ("ON CPU", "ON CPU", 4, 40.0, 57.14, "a", 1),
        ("db file sequential read", "User I/O", 2, 20.0, 28.57, "c", 2),
        ("Unknown", "Unknown", 1, 10.0, 14.29, "d", 1),
    ]


def test_hourly_top_sql_small_cases(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    # made-up samples: (minute, session_id, sql_id); hour 10 has a tie and a sample without a statement
    rows = [(0, 1, "b"), (1, 1, "b"), (2, 1, "a"), (3, 1, "a"), (4, 1, "c"), (5, 1, None),
            (5, 1, None), (60, 2, "z")]
    data = [(t + dt.timedelta(minutes=m), 1, m, 1, sid, 1, q) for m, sid, q in rows]
    cols = ("sample_time timestamp_ntz, snap_id long, sample_id long, instance_number long, session_id long, "
            "session_serial_no long, sql_id string")
    got = [tuple(r) for r in workload.hourly_top_sql(spark.createDataFrame(data, cols), n=2).collect()]
    ten, eleven = t, t + dt.timedelta(hours=1)
    assert got == [
        (ten, 1, "a", 2, 33.33, 20 / 3600),
        (ten, 2, "b", 2, 33.33, 20 / 3600),
        (eleven, 1, "z", 1, 100.0, 10 / 3600),
    ]


def test_top_sessions_small_cases(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    # made-up samples: (sample_id, session_id, state, event, sql_id, program)
    rows = [
        (1, 7, "WAITING", "log file sync", "a", "app"), (2, 7, "WAITING", "db file sequential read", "b", "app"),
        (3, 7, "ON CPU", None, "a", "app"), (3, 7, "ON CPU", None, "a", "app"),
        (4, 7, "WAITING", "log file sync", None, None),
        (1, 8, "WAITING", None, None, "batch"),
    ]
    data = [(t + dt.timedelta(seconds=10 * s), 1, s, 1, sid, 1, st, ev, q, 5, p, "m")
            for s, sid, st, ev, q, p in rows]
    cols = ("sample_time timestamp_ntz, snap_id long, sample_id long, instance_number long, session_id long, "
            "session_serial_no long, session_state string, event string, sql_id string, user_id long, "
            "program string, module string")
    got = [tuple(r) for r in workload.top_sessions(spark.createDataFrame(data, cols)).collect()]
    assert got == [
        (1, 7, 1, 5, "app", "m", 4, 40.0, 80.0, 2, "log file sync", 2),
        (1, 8, 1, 5, "batch", "m", 1, 10.0, 20.0, 0, "Unknown", 1),
    ]
