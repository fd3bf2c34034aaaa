"""Spark session settings that the reports rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "dbpulse",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or get) a session configured for the reports.

    The session time zone is pinned to UTC because the telemetry carries
    wall-clock times without a zone and ``date_trunc`` returns zoned
    timestamps that are cast back.  Adaptive query execution stays on so
    that shuffle partition counts, join strategies and skewed partitions
    are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as is; a cluster without one is an error, because a folder local to one
    machine would not survive the loss of an executor.  Only a local-mode
    session without the setting (development runs and tests) gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="dbpulse-ckpt-")
    if "://" not in configured:
        os.makedirs(configured, exist_ok=True)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
