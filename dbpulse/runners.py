"""Reports run over a folder of telemetry tables with their default parameters.

Each function takes a Spark session and the folder that holds the
telemetry tables (``<name>.parquet``) and returns the report's DataFrame.
Keyword arguments, where a function takes them, are the report's own
parameters, such as ``period`` or ``sql_id``.
These are what scheduled jobs and the command line call.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.jobs import digest
from dbpulse.operators import cache, capacity, incidents, locks, sessions, space, tuning, waits, workload
from dbpulse.plans import listing, lookup
from dbpulse.session import job_folder
from dbpulse.sources import capture_log, curate
from dbpulse.sources.tables import Telemetry
from dbpulse.streaming import activity, dml


def top_sql(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.top_sql(t.sqlstat_deltas, t.snap_calendar, t.sql_texts, **params)


def plan_history(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.plan_history(t.sqlstat_deltas, t.snap_calendar, **params)


def long_running_sql(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.long_running_sql(t.session_samples, t.sql_texts, **params)


def executions(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.executions(t.session_samples, **params)


def table_workload(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.table_workload(t.session_samples, t.sql_texts, **params)


def index_workload(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.index_workload(t.session_samples, t.plan_lines, t.sql_texts, **params)


def top_objects(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.top_objects(t.session_samples, t.db_objects, **params)


def object_read_share(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.object_read_share(t.session_samples, t.plan_lines, t.sql_texts, **params)


def current_activity(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.current_activity(t.session_samples, t.sql_texts, **params)


def client_activity(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.client_activity(t.session_samples, **params)


def plan_line_timeline(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.plan_line_timeline(t.session_samples, **params)


def memory_growth(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.memory_growth(t.session_samples, **params)


def execution_profile(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.execution_profile(t.session_samples, **params)


def plan_regressions(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.plan_regressions(t.sqlstat_deltas, t.snap_calendar, **params)


def approx_statement_activity(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.approx_statement_activity(t.session_samples, **params)


def column_stats(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.column_stats(t.session_samples, **params)


def bind_history(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.bind_history(t.bind_captures, **params)


def inline_binds(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.inline_binds(t.sql_texts, t.bind_captures, **params)


def top_blockers(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.top_blockers(t.session_samples, t.db_objects, t.sql_texts, **params)


def blocking_chains(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.blocking_chains(t.session_samples, **params)


def lock_history(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.lock_history(t.session_samples, t.sql_texts, **params)


def session_overview(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.session_overview(t.live_sessions, t.sql_texts, **params)


def session_memory(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.session_memory(t.live_sessions, **params)


def process_memory(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.process_memory(t.live_sessions, **params)


def sessions_running(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return sessions.sessions_running(t.live_sessions, **params)


def undo_by_statement(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return waits.undo_by_statement(t.undo_intervals, **params)


def undo_by_hour(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return waits.undo_by_hour(t.undo_intervals, **params)


def undo_interval_list(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The intervals of the statement credited with the most undo."""
    t = Telemetry(spark, base_dir)
    return waits.undo_interval_list(t.undo_intervals, waits.most_undo_statement(t.undo_intervals), **params)


def segment_reads(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return waits.segment_reads(t.segment_deltas, t.snap_calendar, t.db_objects, **params)


def segment_growth(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The growth of the object with the largest allocated space."""
    t = Telemetry(spark, base_dir)
    return waits.segment_growth(t.segment_deltas, t.snap_calendar, t.db_objects,
                                waits.largest_object(t.segment_deltas, t.db_objects), **params)


def wait_distribution(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return waits.wait_distribution(t.wait_histogram, t.snap_calendar, **params)


def read_latency(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return waits.read_latency(t.wait_histogram, t.snap_calendar, **params)


def read_latency_deltas(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return waits.read_latency_deltas(t.wait_histogram, t.snap_calendar, **params)


def unused_indexes(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return capacity.unused_indexes(t.db_objects, t.session_samples, t.plan_lines, t.mod_captures, **params)


def dml_rates(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return capacity.dml_rates(t.mod_captures, t.db_objects, **params)


def segment_sizes(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return capacity.segment_sizes(t.db_objects, **params)


def stats_freshness(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return capacity.stats_freshness(t.db_objects, **params)


def plan_listing(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return listing.plan_listing(t.plan_lines, **params)


def plan_misestimates(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return listing.plan_misestimates(t.plan_lines, **params)


def telemetry_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the exported activity samples into a fresh folder and return the curated table."""
    out = job_folder(spark, "telemetry-load")
    curated_path, _ = curate.load_table(spark, f"{base_dir}/session_samples.parquet", out)
    return curate.read_curated(spark, curated_path)


def modification_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the capture history into a fresh capture log, one capture day per batch."""
    t = Telemetry(spark, base_dir)
    return capture_log.backfill_log(spark, t.mod_captures, job_folder(spark, "capture-log"))


def _arriving(base_dir: str, table: str) -> str:
    """A table as a stream's source, whether it is one file or a folder of them.

    Written as a pattern, because Spark takes any other streamed path for a folder.
    """
    return f"{base_dir}/{{{table}.parquet}}"


def activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the activity stream over the folder's samples to the end and return every window.

    All files are in the first micro-batch, so none is late, and a tick after
    the last sample closes the windows that are open then.
    """
    t = Telemetry(spark, base_dir)
    folder = job_folder(spark, "activity-stream")
    last = t.session_samples.agg(F.max("sample_time")).first()[0]
    if last is not None:
        activity.close_windows(spark, f"{folder}/clock", last + timedelta(hours=1))
    query = activity.start_activity_stream(spark, _arriving(base_dir, "session_samples"), t.sql_texts,
                                           f"{folder}/sink", f"{folder}/checkpoint", f"{folder}/clock")
    query.awaitTermination()
    return activity.read_activity(spark, f"{folder}/sink")


def dml_delta_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the change-counter delta stream over the folder's captures and return its output."""
    folder = job_folder(spark, "dml-delta-stream")
    query = dml.start_dml_delta_stream(spark, _arriving(base_dir, "mod_captures"), f"{folder}/sink",
                                       f"{folder}/checkpoint")
    query.awaitTermination()
    return dml.read_deltas(spark, f"{folder}/sink")


def wait_event_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event shares over system-event totals derived from the wait histogram."""
    t = Telemetry(spark, base_dir)
    return cache.wait_event_share(cache.events_from_histogram(t.wait_histogram))


def metric_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buffer cache hit ratio of instance 2, from metrics derived from segment statistics."""
    t = Telemetry(spark, base_dir)
    return cache.metric_series(cache.metrics_from_segments(t.segment_deltas, t.snap_calendar),
                               "Buffer Cache Hit Ratio", 2)


def space_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space per segment as of the newest segment statistics."""
    t = Telemetry(spark, base_dir)
    return space.space_usage(space.segment_space_from_deltas(t.segment_deltas, t.db_objects))


def reclaimable_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reclaimable space of APPOWN's segments as of the newest segment statistics."""
    t = Telemetry(spark, base_dir)
    return space.reclaimable_space(space.segment_space_from_deltas(t.segment_deltas, t.db_objects),
                                   "APPOWN")


def rows_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored sample rows behind every sampled lock wait, fetched by physical address."""
    path = f"{base_dir}/session_samples.parquet"
    waits_at = lookup.with_address(spark.read.parquet(path)).where(
        F.col("blocking_session").isNotNull())
    return lookup.rows_at(spark, path, waits_at)


def resolve_sql_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every statement seen in the samples or the live sessions, archived or else still cached."""
    t = Telemetry(spark, base_dir)
    ids = (t.session_samples.select("sql_id").unionByName(t.live_sessions.select("sql_id"))
           .where(F.col("sql_id").isNotNull()))
    return lookup.resolve_sql_text(t.sql_texts, t.cursors, ids)


def weekly_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the week's core reports to a fresh folder and list them."""
    return digest.run_weekly_digest(spark, base_dir, job_folder(spark, "weekly-digest"))


def active_session_load(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.active_session_load(t.session_samples, **params)


def top_events(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.top_events(t.session_samples, **params)


def top_sessions(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.top_sessions(t.session_samples, **params)


def hourly_top_sql(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.hourly_top_sql(t.session_samples, **params)


def plan_line_hotspots(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.plan_line_hotspots(t.session_samples, t.plan_lines, **params)


def locked_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables locked by open transactions of the live sessions."""
    t = Telemetry(spark, base_dir)
    return locks.locked_objects(locks.table_locks(t.session_details), t.db_objects)


def lock_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return locks.lock_details(locks.table_locks(t.session_details), t.db_objects, t.live_sessions, t.cursors)


def lock_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders of table locks on the object that most sessions lock (ties by name)."""
    t = Telemetry(spark, base_dir)
    held = t.session_details.where("kind = 'LOCK'")
    counts = held.where("type = 'TM'").groupBy(F.col("id1").alias("object_id")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.join(t.db_objects, "object_id").select(
        F.min_by("object_name", F.struct(-F.col("n"), "object_name"))).scalar()
    return locks.lock_holders(held, t.live_sessions, t.db_objects, top, "TM")


def session_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the live session with the largest one."""
    details = Telemetry(spark, base_dir).session_details
    return locks.session_statistics(details, *locks.busiest_session(details))


def session_undo(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return locks.session_undo(t.session_details, t.live_sessions, t.undo_intervals, **params)


def subpartition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the day partitions, by load, that curating the folder's samples writes."""
    path, _ = curate.load_table(spark, f"{base_dir}/session_samples.parquet", job_folder(spark, "curated"))
    return space.subpartition_sizes(spark.read.schema("day date, load_id string").parquet(path), ["day", "load_id"])


def statement_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return locks.statement_origins(t.cursors, t.session_samples)


def stats_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics versions of the table name with the most of them (ties by name)."""
    history = Telemetry(spark, base_dir).table_stats_history
    counts = history.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    top = counts.select(F.min_by("table_name", F.struct(-F.col("n"), "table_name"))).scalar()
    return space.stats_history(history, top)


def stats_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each table's statistics in force at the latest update of any."""
    history = Telemetry(spark, base_dir).table_stats_history
    return space.stats_as_of(history, history.select(F.max("stats_update_time")).scalar())


def plan_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return space.plan_statistics(space.plan_appearances(t.sqlstat_deltas, t.snap_calendar, t.plan_lines, t.db_objects),
                                 t.table_stats_history)


def plan_change_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return space.plan_change_causes(space.plan_appearances(t.sqlstat_deltas, t.snap_calendar, t.plan_lines, t.db_objects),
                                    t.table_stats_history)


def stats_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics that moved by more than 5% within the last week of updates."""
    history = Telemetry(spark, base_dir).table_stats_history
    last = history.select(F.max("stats_update_time")).scalar()
    return space.stats_diff(history, last - F.expr("interval 7 days"), last, 5)


def tablespace_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = Telemetry(spark, base_dir).file_space
    return space.tablespace_usage(rows.where("kind = 'FILE'"), rows.where("kind = 'FREE'"))


def tablespace_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return space.tablespace_forecast(t.file_space, t.segment_deltas, t.snap_calendar, t.db_objects)


def statement_families(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return workload.statement_families(t.sql_texts, t.sqlstat_deltas)


def lock_incidents(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return incidents.lock_incidents(t.session_samples, t.db_objects, **params)


def incident_report(spark: SparkSession, base_dir: str, period: tuple | None = None, sql_id: str | None = None,
                    curated: str | None = None) -> DataFrame:
    """What statements did in a period (by default the busiest hour), against the time before.

    ``period`` holds two times, as datetimes or ISO text.  With ``curated``,
    the folder of a curated sample table, only the days that the period and
    its baseline touch are read from there.
    """
    t = Telemetry(spark, base_dir)
    samples = curate.read_curated(spark, curated) if curated else t.session_samples
    chosen = period or incidents.busiest_hour(samples)
    start, end = [datetime.fromisoformat(str(p or "1970-01-01")) for p in chosen]  # without samples, any time will do
    if curated:
        samples = curate.read_curated(spark, curated, days=((start - (end - start)).date(), end.date()))
    return incidents.incident_report(samples, t.sql_texts, (start, end), sql_id)


def full_scans(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return tuning.full_scans(t.session_samples, t.plan_lines, t.db_objects, **params)


def slow_hours(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = Telemetry(spark, base_dir)
    return tuning.slow_hours(t.sqlstat_deltas, t.snap_calendar, **params)


def statement_dossier(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The overview of every statement; ``dbpulse.jobs.dossier`` also writes plans, costs and binds."""
    t = Telemetry(spark, base_dir)
    return tuning.statement_dossier(t.session_samples, t.sqlstat_deltas, t.sql_texts, t.db_objects, **params)
