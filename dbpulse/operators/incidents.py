"""Reports for looking into one incident: lock queues, and what ran before and during a window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.expressions import blank_to_null, hour_floor, in_period
from dbpulse.operators.common import distinct_samples, statement_text


def lock_incidents(session_samples: DataFrame, db_objects: DataFrame, period=None,
                   gap: str = "15 minutes") -> DataFrame:
    """Lock waits on an object joined into incidents, with duration, waiting sessions and main blocker.

    A wait at most ``gap`` after the one before on the same object belongs
    to its incident.  Incidents are found over the distinct times of waits
    on an object, of which there are no more than sampling ticks, and the
    waits are then matched to them.
    """
    objects = db_objects.select("object_id", "owner", "object_name")
    waits = distinct_samples(
        session_samples, ["sample_time", "current_obj_no", "blocking_session", "blocking_session_serial_no"],
        F.col("blocking_session").isNotNull() & in_period("sample_time", period))
    waits = waits.withColumnRenamed("current_obj_no", "object_id").join(objects.select("object_id"), "object_id",
                                                                        "left_semi")
    by_time = Window.partitionBy("object_id").orderBy("sample_time")
    before = F.lag("sample_time").over(by_time)
    opens = before.isNull() | (F.col("sample_time") > before + F.expr(f"interval {gap}"))
    times = (waits.select("object_id", "sample_time").distinct()
             .withColumn("opened", F.when(opens, F.col("sample_time")))
             .withColumn("start_time", F.max("opened").over(by_time)).drop("opened"))
    incident = ["object_id", "start_time"]
    placed = waits.join(times, ["object_id", "sample_time"])
    blocker = ["blocking_session", "blocking_session_serial_no"]
    main = placed.groupBy(*incident, *blocker).agg(F.count(F.lit(1)).alias("n")).groupBy(*incident).agg(
        F.min_by(F.struct(*blocker), F.struct(-F.col("n"), *blocker)).alias("main"))
    found = placed.groupBy(*incident).agg(
        F.max("sample_time").alias("end_time"), F.count(F.lit(1)).alias("samples"),
        F.count_distinct(F.struct("instance_number", "session_id", "session_serial_no")).alias("waiting_sessions"))
    return found.join(main, incident).join(objects, "object_id").select(
        "object_id", "start_time", "end_time", "owner", "object_name", "samples", "waiting_sessions", "main.*")


def busiest_hour(session_samples: DataFrame) -> tuple:
    """Start and end of the full hour that holds the most samples (ties to the earliest)."""
    hours = distinct_samples(session_samples, ["sample_time"]).groupBy(hour_floor("sample_time").alias("hour")).count()
    start = F.min_by("hour", F.struct(-F.col("count"), "hour"))
    return tuple(hours.agg(start, start + F.expr("interval 1 hour")).first())


def incident_report(session_samples: DataFrame, sql_texts: DataFrame, period: tuple,
                    sql_id: str | None = None) -> DataFrame:
    """What each statement did in a period, against the equally long time before it.

    ``period`` is (start, end) as datetimes, both inclusive.  ``pct`` is the
    share of all samples of the period, also when one statement is chosen.
    A plan is new if the statement ran before the period, but not with it.
    """
    start, end = period
    samples = distinct_samples(
        session_samples, ["sample_time", "sql_id", "sql_plan_hash_value", "event", "blocking_session"],
        in_period("sample_time", (start - (end - start), end)))
    now = F.col("sample_time") >= F.lit(start).cast("timestamp_ntz")
    rows = samples.select(blank_to_null("sql_id").alias("sql_id"), "sql_plan_hash_value", "blocking_session", now.alias("now"),
                          F.coalesce(blank_to_null("event"), F.lit("ON CPU")).alias("event"))
    total = rows.where("now").select(F.count(F.lit(1))).scalar()
    if sql_id is not None:
        rows = rows.where(F.col("sql_id") == sql_id)
    counts = rows.groupBy("sql_id", "event", "sql_plan_hash_value").agg(
        F.count_if("now").alias("n"), F.count_if(~F.col("now")).alias("before"),
        F.count_if(F.col("now") & F.col("blocking_session").isNotNull()).alias("blocked"))
    events = counts.groupBy("sql_id", "event").agg(F.sum("n").alias("n")).where("n > 0").groupBy("sql_id").agg(
        F.min_by("event", F.struct(-F.col("n"), "event")).alias("event"))
    plans = counts.where("sql_plan_hash_value <> 0").groupBy("sql_id", "sql_plan_hash_value").agg(
        (F.sum("n") > 0).alias("now"), (F.sum("before") > 0).alias("before")).groupBy("sql_id").agg(
        F.max(F.expr("now and not before")).alias("unseen"))
    whole = counts.groupBy("sql_id").agg(F.sum("n").alias("samples"), F.sum("before").alias("baseline_samples"),
                                         F.sum("blocked").alias("blocked_samples")).where("samples > 0")
    for other in (events, plans):
        named = other.withColumnRenamed("sql_id", "of")
        whole = whole.join(named, whole["sql_id"].eqNullSafe(named["of"]), "left").drop("of")
    return whole.join(statement_text(sql_texts), "sql_id", "left").select(
        "sql_id", "samples", "baseline_samples", (F.lit(100.0) * F.col("samples") / total).alias("pct"), "event",
        "blocked_samples", ((F.col("baseline_samples") > 0) & F.coalesce("unseen", F.lit(False))).alias("new_plan"),
        "sql_text")
