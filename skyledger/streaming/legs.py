"""Streaming jobs over the leg topic: best legs, their change log and the itineraries built from them."""

import contextlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.address import Address
from skyledger.functions.formatting import format_flight_line
from skyledger.operators import itineraries
from skyledger.operators.days import collect_flight_days, filter_by_days
from skyledger.operators.itineraries import BRIEF_ANSWER_COLUMNS, GAP_DAYS, TRIP_KEY
from skyledger.operators.legs import (
    BEST_LEG_COLUMNS,
    KEY_COLUMNS,
    LEG_KEY,
    best_leg_changes,
    best_legs,
    deduplicate_leg_candidates,
)
from skyledger.schema import LEG_LAYOUT
from skyledger.scratch import cached, materialized
from skyledger.sinks.text import keyed_line, replace_date_partitions
from skyledger.sinks.versioned import VersionedTable, job_table
from skyledger.sources.topics import read_flight_stream, read_request_stream
from skyledger.streaming.runner import (
    REFRESH_INTERVAL,
    Trigger,
    maintain_table,
    start,
    upsert_stream,
)


def _write_leg_snapshot(table: VersionedTable, folder: str) -> None:
    """Overwrite the date partitions that changed since the table version of the last snapshot."""
    spark = table.read_with_superseded().sparkSession
    version_path = storage.join(folder, "_version.json")
    last_version = 0
    with contextlib.suppress(json.JSONDecodeError):
        last_version = (
            storage.read_json(spark, version_path)
            if storage.exists(spark, version_path)
            else 0
        )
    legs = (
        filter_by_days(
            table.read(),
            collect_flight_days(table.read_with_superseded(since=last_version)),
        )
        if last_version
        else table.read()
    )
    replace_date_partitions(
        legs, folder, keyed_line(KEY_COLUMNS, format_flight_line(LEG_LAYOUT), " ")
    )
    storage.write_json(spark, version_path, table.version)


def stream_best_legs(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
    snapshot: bool = True,
    mirror: str | None = None,
) -> StreamingQuery:
    """Maintain the least delayed flight per slot, date and route, as a table and as ``key flight`` lines.

    Each batch upserts only its own keys. The ``snapshot`` is partitioned by date, and only the affected partitions
    are overwritten.
    """
    legs = best_legs(read_flight_stream(spark, topic, LEG_LAYOUT))
    return upsert_stream(
        legs,
        output,
        LEG_KEY,
        trigger,
        snapshot=_write_leg_snapshot if snapshot else None,
        mirror=mirror,
    )


def stream_best_leg_changes(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
    any_order: bool = False,
) -> StreamingQuery:
    """Log every message that lowers the best arrival delay for its slot, date and route.

    Messages are processed in id order, so the job fails if one arrives after a change with a higher id was logged for
    its key. With ``any_order``, required for multi-partition Kafka topics, it is applied as of its arrival instead.

    The change log also serves as the state: each batch reads back only the dates it affects, and a single commit
    covers both output and state.
    """
    if Address.parse(topic).format == "text":
        raise ValueError(
            "A change log needs the order of the messages, and lines of text have no ids"
        )

    def append_changes(log: VersionedTable, messages: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_leg_candidates(messages)) as candidates:
            history = (
                filter_by_days(log.read(), collect_flight_days(candidates))
                if log.exists()
                else None
            )
            log.append(
                best_leg_changes(
                    candidates, history, any_order=any_order
                ).sortWithinPartitions(*LEG_KEY),
                batch_id,
            )

    messages = read_flight_stream(spark, topic, LEG_LAYOUT).select(
        "message_id", *LEG_LAYOUT
    )
    return maintain_table(messages, "append", append_changes, output, trigger)


def stream_trip_watch(
    spark: SparkSession,
    topic: str,
    requests: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Find itineraries for the trip requests arriving in the ``requests`` folder and update them as better legs arrive.

    Spark does not support stream-stream joins in update mode, so both streams are unioned into one query. Each batch
    upserts its best legs into ``<output>/best_legs``, then computes itineraries for new requests and for existing
    requests affected by those legs.
    """
    legs_table = job_table(spark, output, "best_legs")
    results_table = job_table(spark, output)
    is_request = F.col("request_id").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            affected_days = collect_flight_days(batch, (-GAP_DAYS, 0, GAP_DAYS))
            changed_legs = batch.filter(~is_request).select(*BEST_LEG_COLUMNS)
            legs_table.upsert(changed_legs, LEG_KEY, batch_id)
            pending = batch.filter(is_request).select("request_id", *TRIP_KEY)
            if results_table.exists():
                existing = filter_by_days(
                    results_table.read_with_superseded(), affected_days
                ).select(*pending.columns)
                pending = itineraries.find_requests_using_legs(
                    existing, changed_legs
                ).unionByName(pending)
            with materialized(pending, "due-requests") as trips:
                legs = filter_by_days(
                    legs_table.read(
                        among=itineraries.get_required_leg_keys(trips).distinct()
                    ),
                    affected_days,
                )
                results = itineraries.find_itineraries(legs, trips)
                results_table.upsert(
                    results.select(*BRIEF_ANSWER_COLUMNS, *TRIP_KEY),
                    ["flight_date", "request_id"],
                    batch_id,
                )

    events = best_legs(read_flight_stream(spark, topic, LEG_LAYOUT)).unionByName(
        read_request_stream(spark, requests), allowMissingColumns=True
    )
    return start(
        spark,
        events.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        trigger,
        state_grows=True,
    )
