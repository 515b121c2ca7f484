"""Helpers for starting streaming queries and writing their output to tables and snapshots.

Every streaming job stores its files under one output folder: ``checkpoint``, ``table`` and, usually, ``snapshot``.
Restarting a job with the same folder resumes it. With a new folder, it rereads the topic from the earliest message.

A job's ``trigger`` is its processing-time interval, and the job returns as soon as the query starts. With ``CATCH_UP``
it processes all available data and blocks until done. No job sets a watermark: results are cumulative, and late
messages are never dropped.

The number of state partitions is taken from ``spark.sql.shuffle.partitions`` when a stream first starts, and is fixed
for the lifetime of its checkpoint.
"""

import contextlib
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger import storage
from skyledger.scratch import cached, force_evaluation
from skyledger.session import session_settings
from skyledger.sinks.tables import mirror_rows
from skyledger.sinks.versioned import VersionedTable, job_table


class CatchUp:
    """Trigger that processes all available data and then stops (Spark's ``availableNow``)."""


REFRESH_SECONDS = 10
REFRESH_INTERVAL = f"{REFRESH_SECONDS} seconds"
CATCH_UP = CatchUp()

Trigger = str | CatchUp
# Refreshes the text snapshot in the given folder from the table.
SnapshotWriter = Callable[[VersionedTable, str], None]
# Writes one micro-batch to the table under its batch id.
BatchWriter = Callable[[VersionedTable, DataFrame, int], None]

# State keyed by date is unbounded, so store it in RocksDB rather than on the heap and checkpoint only each batch's
# changes. Values already set on the session take precedence.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger: Trigger,
    *,
    state_grows: bool = False,
) -> StreamingQuery:
    """Start a query with its checkpoint under ``output``. With ``CATCH_UP``, block until it terminates.

    Uses the session's state store, defaulting to RocksDB if ``state_grows`` marks the state as unbounded.
    """
    writer = writer.option("checkpointLocation", storage.join(output, "checkpoint"))
    defaults = _LARGE_STATE_CONF if state_grows else {}
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, settings):
        if not isinstance(trigger, CatchUp):
            return writer.trigger(processingTime=trigger).start()
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def maintain_table(
    stream: DataFrame,
    output_mode: str,
    write_batch: BatchWriter,
    output: str,
    trigger: Trigger,
    snapshot: SnapshotWriter | None = None,
    *,
    state_grows: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch`` exactly once, and maintain a ``snapshot`` of ``<output>/table``.

    With ``CATCH_UP``, batches run back to back, so the snapshot is refreshed only every ``REFRESH_SECONDS`` and once
    the query finishes.
    """
    spark, is_catch_up = stream.sparkSession, isinstance(trigger, CatchUp)
    table, refreshed_at, snapshot_is_current = (
        job_table(spark, output),
        time.monotonic(),
        False,
    )

    def refresh_snapshot() -> None:
        nonlocal refreshed_at, snapshot_is_current
        if snapshot and table.exists() and not snapshot_is_current:
            snapshot(table, storage.join(output, "snapshot"))
            refreshed_at, snapshot_is_current = time.monotonic(), True

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal snapshot_is_current
        if table.holds(batch_id):
            # A replayed batch is already committed, but must still be evaluated for Spark to save the streaming state.
            force_evaluation(batch)
        else:
            write_batch(table, batch, batch_id)
            snapshot_is_current = False
        if not is_catch_up or time.monotonic() - refreshed_at >= REFRESH_SECONDS:
            refresh_snapshot()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query = start(spark, writer, output, trigger, state_grows=state_grows)
    if is_catch_up:
        refresh_snapshot()
    return query


def upsert_stream(
    updates: DataFrame,
    output: str,
    keys: Sequence[str],
    trigger: Trigger = REFRESH_INTERVAL,
    *,
    snapshot: SnapshotWriter | None = None,
    mirror: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into ``<output>/table``, keeping one current row per key.

    If ``mirror`` gives the address of a keyed store such as Cassandra, the changed rows are also written there.
    """

    def upsert_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if mirror else contextlib.nullcontext():
            if mirror:
                mirror_rows(batch, mirror)
            table.upsert(batch, keys, batch_id)

    has_date_key = any(
        name in keys and dtype == "date" for name, dtype in updates.dtypes
    )
    return maintain_table(
        updates,
        "update",
        upsert_batch,
        output,
        trigger,
        snapshot,
        state_grows=has_date_key,
    )


def snapshot_stream(
    aggregates: DataFrame,
    output: str,
    transform: Callable[[DataFrame], DataFrame],
    trigger: Trigger = REFRESH_INTERVAL,
    *,
    snapshot: SnapshotWriter | None = None,
) -> StreamingQuery:
    """After each batch, overwrite ``<output>/table`` with ``transform`` applied to the complete streaming aggregate.

    This suits rankings over a bounded key set, where one message can move any row. ``transform`` must consume all of
    its input, otherwise Spark does not save the streaming state.
    """

    def overwrite_table(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch), batch_id)

    return maintain_table(
        aggregates, "complete", overwrite_table, output, trigger, snapshot
    )
