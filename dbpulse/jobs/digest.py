"""The weekly digest: the week's core reports written to one folder per report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.functions.expressions import in_period
from dbpulse.operators import capacity, sessions, waits, workload
from dbpulse.sources.tables import Telemetry

REPORTS = ("top_sql", "long_running_sql", "top_blockers", "read_latency", "unused_indexes", "dml_rates")


def latest_week(t: Telemetry) -> tuple:
    """The seven days up to the latest activity sample."""
    last = F.max("sample_time")
    return tuple(t.session_samples.agg(last - F.expr("interval 7 days"), last).first())


def weekly_reports(t: Telemetry, period=None) -> dict[str, DataFrame]:
    """The digest's reports over one period of a telemetry folder (lazy), by default its latest week."""
    period = period or latest_week(t)
    captures = t.mod_captures.where(in_period("capture_time", period))
    return {
        "top_sql": workload.top_sql(t.sqlstat_deltas, t.snap_calendar, t.sql_texts, period=period),
        "long_running_sql": workload.long_running_sql(t.session_samples, t.sql_texts, period=period),
        "top_blockers": sessions.top_blockers(t.session_samples, t.db_objects, t.sql_texts, period=period),
        "read_latency": waits.read_latency(t.wait_histogram, t.snap_calendar, period=period),
        "unused_indexes": capacity.unused_indexes(t.db_objects, t.session_samples, t.plan_lines,
                                                  captures, since=period[0] or "1970-01-01"),
        "dml_rates": capacity.dml_rates(captures, t.db_objects),
    }


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str,
                  parallel: int | None = None) -> DataFrame:
    """Write each report to ``out_dir/<report>`` (overwriting) and list what was written.

    Every report is its own Spark job, so a failed report can be re-run
    alone; writing again replaces the folders.  Up to ``parallel`` reports
    (by default all) are submitted at once from driver threads, so the
    scheduler runs their stages side by side instead of leaving slots idle
    while one small report finishes; the first failure is raised after the
    others end.  The listing counts rows from the written files, not from
    the driver.
    """
    def write(name: str) -> str:
        path = f"{out_dir}/{name}"
        reports[name].write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel or len(reports))) as pool:
        paths = dict(zip(reports, pool.map(write, reports)))
    listing = None
    for name, path in paths.items():
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        listing = written if listing is None else listing.unionByName(written)
    return listing


def run_weekly_digest(spark: SparkSession, base_dir: str, out_dir: str, period=None,
                      parallel: int | None = None) -> DataFrame:
    """Write the digest's reports over one period (by default the latest week) and list them."""
    return write_reports(spark, weekly_reports(Telemetry(spark, base_dir), period), out_dir, parallel)
