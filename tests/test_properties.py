"""Properties that hold whatever the data: shares, telescoping deltas, set differences."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from dbpulse import runners


def test_read_shares_sum_to_one_hundred(spark, sf001):
    rows = runners.object_read_share(spark, sf001).collect()
    pcts = [r.pct for r in rows if r.pct is not None]
    assert pcts and abs(sum(pcts) - 100.0) <= 0.005 * len(pcts) + 1e-9


def test_event_shares_sum_to_one_hundred(spark, sf001):
    pcts = [r.pct for r in runners.wait_event_share(spark, sf001).collect()]
    assert abs(sum(pcts) - 100.0) <= 0.005 * len(pcts) + 1e-9


def test_change_deltas_telescope(spark, sf001):
    got = {(r.table_owner, r.table_name): (r.inserts, r.updates, r.deletes)
           for r in runners.dml_rates(spark, sf001).collect()}
    ends = duckdb.sql(f"""
        WITH c AS (SELECT DISTINCT * FROM '{sf001}/mod_captures.parquet'),
        o AS (SELECT *, row_number() OVER (PARTITION BY table_owner, table_name
                ORDER BY timestamp, inserts, updates, deletes) AS a,
                row_number() OVER (PARTITION BY table_owner, table_name
                ORDER BY timestamp DESC, inserts DESC, updates DESC, deletes DESC) AS z FROM c)
        SELECT f.table_owner, f.table_name, l.inserts - f.inserts, l.updates - f.updates,
               l.deletes - f.deletes
        FROM o f JOIN o l ON l.table_owner = f.table_owner AND l.table_name = f.table_name
        WHERE f.a = 1 AND l.z = 1 AND f.z > 1""").fetchall()
    assert {(a, b): (c, d, e) for a, b, c, d, e in ends} == got


def test_unused_index_candidates_are_not_in_cached_plans(spark, sf001):
    names = {r.index_name for r in runners.unused_indexes(spark, sf001).collect()}
    cached = {r[0] for r in duckdb.sql(
        f"SELECT DISTINCT object_name FROM '{sf001}/plan_lines.parquet' WHERE plan_source = 'cursor'").fetchall()}
    assert names and not (names & cached)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bucket_percentages_never_exceed_one_hundred(spark, data_root, folder):
    df = runners.wait_distribution(spark, f"{data_root}/{folder}")
    total = sum(F.coalesce(F.col(f"pct_{b}"), F.lit(0.0)) for b in (1, 2, 4, 8, 16, 32, 64, 128, 256, 512))
    assert df.where(total > 100.0 + 0.05).count() == 0


def test_executions_sum_to_the_statement_totals(spark, sf001):
    per_exec = runners.executions(spark, sf001).groupBy("sql_id").agg(F.sum("samples").alias("s"))
    per_sql = runners.long_running_sql(spark, sf001).select("sql_id", "samples")
    assert per_exec.join(per_sql, "sql_id").where(F.col("s") != F.col("samples")).count() == 0
    assert per_exec.count() == per_sql.count()
