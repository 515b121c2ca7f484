"""Streaming ingestion, deduplication and feed monitoring. Each row is written exactly once, even across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.functions.schedule import epoch_hour, utc_date, utc_hour
from skyledger.operators.cleaning import filter_complete_rows, extract_legs, is_complete
from skyledger.schema import DELAY_LAYOUT, LEG_LAYOUT
from skyledger.scratch import cached, materialized
from skyledger.sinks.versioned import VersionedTable, job_table
from skyledger.sources.archives import (
    UnpackResult,
    content_digest,
    is_rejected,
    read_archive_stream,
    unpack_archives,
)
from skyledger.sources.lines import OK, validate_lines
from skyledger.sources.topics import read_flight_stream, read_messages
from skyledger.streaming.runner import REFRESH_INTERVAL, Trigger, start, upsert_stream


def stream_flight_ingest(
    spark: SparkSession, topic: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Ingest the delay topic as typed rows, and write malformed messages to ``<output>/quarantine`` with the reason."""
    table = job_table(spark, output)
    quarantine = job_table(spark, output, "quarantine")
    is_valid = F.col("status") == OK

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            table.append(
                messages.filter(is_valid).select("message_id", *DELAY_LAYOUT), batch_id
            )
            malformed = messages.filter(~is_valid).select(
                "message_id", "payload", F.col("status").alias("reason")
            )
            quarantine.append(malformed, batch_id)

    parsed = validate_lines(read_messages(spark, topic), DELAY_LAYOUT, text="payload")
    parsed = parsed.select(
        "message_id",
        "status",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        *DELAY_LAYOUT,
    )
    return start(spark, parsed.writeStream.foreachBatch(write_batch), output, trigger)


def stream_distinct_legs(
    spark: SparkSession, topic: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Deduplicate complete legs and append the first occurrence of each to the Parquet folder ``<output>/table``.

    An archive can be republished at any time, so the deduplication state never expires.
    """
    legs = filter_complete_rows(
        read_flight_stream(spark, topic, LEG_LAYOUT), LEG_LAYOUT
    ).select(*LEG_LAYOUT)
    writer = (
        legs.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", storage.join(output, "table"))
    )
    return start(spark, writer, output, trigger, state_grows=True)


def stream_feed_health(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
    late_days: int = 2,
) -> StreamingQuery:
    """Count the leg topic's total, incomplete and late (over ``late_days`` old) messages per UTC publish hour."""
    publish_epoch_hour = epoch_hour("published_at")
    messages = read_flight_stream(spark, topic, LEG_LAYOUT).withColumns(
        {
            "publish_date": utc_date(publish_epoch_hour),
            "publish_hour": utc_hour(publish_epoch_hour),
        }
    )
    keys = ["publish_date", "publish_hour"]
    hourly_stats = messages.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.count_if(~is_complete(LEG_LAYOUT)).alias("incomplete"),
        F.count_if(F.datediff("publish_date", "flight_date") > late_days).alias("late"),
        F.min("flight_date").alias("oldest_flight_date"),
    )
    return upsert_stream(hourly_stats, output, keys, trigger)


def stream_archive_ingest(
    spark: SparkSession, root: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Append the legs from new archives to ``<output>/legs``, and maintain a load log in ``<output>/table``.

    Each archive is logged as loaded, rejected or, if the same content was already received under any name, duplicate.
    Duplicates are detected by digest and never unzipped. The log is written last, so a batch that is retried after a
    partial failure classifies its archives the same way.
    """
    legs_table = job_table(spark, output, "legs")
    load_log = job_table(spark, output)

    def write_batch(archives: DataFrame, batch_id: int) -> None:
        if load_log.holds(batch_id):
            return
        with (
            cached(
                archives.select(
                    "archive_path", "received_at", content_digest().alias("digest")
                )
            ) as metadata,
            cached(_deduplicate_archives(metadata, load_log), eager=True) as new_paths,
        ):
            new_archives = archives.join(new_paths, "archive_path", "left_semi")
            with materialized(
                unpack_archives(new_archives, LEG_LAYOUT), "unpacked"
            ) as unpacked:
                legs_table.append(
                    extract_legs(UnpackResult(unpacked).records), batch_id
                )
                load_log.append(
                    _log_entries(metadata, UnpackResult(unpacked).verdicts), batch_id
                )

    return start(
        spark,
        read_archive_stream(spark, root).writeStream.foreachBatch(write_batch),
        output,
        trigger,
    )


def _deduplicate_archives(metadata: DataFrame, load_log: VersionedTable) -> DataFrame:
    """Return the path of the earliest archive for each digest that is not already in the load log."""
    earliest = metadata.groupBy("digest").agg(
        F.min(F.struct("received_at", "archive_path")).alias("first")
    )
    if load_log.exists():
        earliest = earliest.join(
            load_log.read().filter(F.col("status") != "duplicate"),
            "digest",
            "left_anti",
        )
    return earliest.select("first.archive_path")


def _log_entries(metadata: DataFrame, scan_results: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("status"), "duplicate")
        .when(is_rejected(), "rejected")
        .otherwise("loaded")
    )
    return metadata.join(scan_results, "archive_path", "left").select(
        *metadata.columns,
        status.alias("status"),
        F.when(status == "loaded", F.col("records")).otherwise(0).alias("legs"),
        F.coalesce("error", "missing_headers").alias("detail"),
    )
