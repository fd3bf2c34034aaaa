"""Per-capture change-counter deltas per table, from the capture log read as a stream.

The state of each (owner, table) is its newest processed capture.  Within a
micro-batch a table's captures are taken in timestamp order (ties by
inserts, updates, deletes); a capture not later than the state yields
nothing, otherwise it yields its deltas against the state and becomes the
state.  Output goes to one ``batch_id=N`` folder per micro-batch with an
overwrite, so a re-run batch after a restart never emits a row twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dbpulse.sources.schemas import SCHEMAS

OUTPUT_SCHEMA = ("table_owner string, table_name string, capture_time timestamp_ntz, "
                 "prev_time timestamp_ntz, inserts_delta bigint, updates_delta bigint, "
                 "deletes_delta bigint, hours double")
STATE_SCHEMA = "ts_us long, inserts long, updates long, deletes long"
_COUNTERS = ["inserts", "updates", "deletes"]
_COLUMNS = ["table_owner", "table_name", "capture_time", "prev_time", *[f"{c}_delta" for c in _COUNTERS], "hours"]
_EPOCH, _US = datetime(1970, 1, 1), timedelta(microseconds=1)
_US_PER_HOUR = 3_600_000_000


def _captures(batch: pd.DataFrame) -> Iterator[tuple]:
    """The batch's captures as (time, inserts, updates, deletes), None for what is missing."""
    times = batch["timestamp"].to_numpy("datetime64[us]").tolist()
    counters = [[None if pd.isna(v) else int(v) for v in batch[c].tolist()] for c in _COUNTERS]
    return zip(times, *counters)


def _missing_last(capture: tuple) -> list[tuple]:
    return [(value is None, value) for value in capture]


def step_captures(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                  ) -> Iterator[pd.DataFrame]:
    """Differences between one table's captures in a micro-batch, the last one before it included.

    Captures no later than the last one seen are skipped, and of several at
    one instant the lowest counts.  Hours are rounded half up to 2 places.

    A table has one capture an hour, so its rows in a micro-batch are few and
    tables are many: plain values cost far less here than pandas operations,
    whose fixed cost would be paid for every table.
    """
    captures = [c for batch in batches for c in _captures(batch) if c[0] is not None]
    last = None
    if state.exists:
        seen_us, *counters = state.get
        last = (_EPOCH + seen_us * _US, *counters)
    deltas = []
    for capture in sorted(captures, key=_missing_last):
        if last is not None:
            if capture[0] <= last[0]:
                continue
            gap = (capture[0] - last[0]) // _US
            changes = [None if new is None or old is None else new - old for new, old in zip(capture[1:], last[1:])]
            deltas.append((*key, capture[0], last[0], *changes, (200 * gap + _US_PER_HOUR) // (2 * _US_PER_HOUR) / 100))
        last = capture
    if last is not None:
        state.update(((last[0] - _EPOCH) // _US, *last[1:]))
    if deltas:
        yield pd.DataFrame(deltas, columns=_COLUMNS, dtype=object)


def capture_deltas_stream(captures: DataFrame) -> DataFrame:
    """Keyed-state deltas of a streaming capture DataFrame (append mode)."""
    cols = captures.select("table_owner", "table_name", "timestamp", "inserts", "updates", "deletes")
    return cols.groupBy("table_owner", "table_name").applyInPandasWithState(
        step_captures, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def read_capture_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["mod_captures"]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_dml_delta_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                           file_pattern: str = "*.parquet", available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the delta stream over capture files arriving in ``source_dir``."""
    deltas = capture_deltas_stream(read_capture_stream(spark, source_dir, file_pattern,
                                                       max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = (deltas.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_deltas(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All deltas the stream has emitted so far (empty before its first batch)."""
    try:
        df = spark.read.schema(OUTPUT_SCHEMA + ", batch_id long").parquet(sink_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return df.drop("batch_id")
