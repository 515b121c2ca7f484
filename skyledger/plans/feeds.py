"""Queries that decode, validate, ingest and export the text feeds."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.jobs import deliveries, feeds
from skyledger.operators.cleaning import profile_field_validity
from skyledger.operators.feeds import detect_feed_outages
from skyledger.scratch import scratch_folder
from skyledger.sources.tables import TEXT_TABLES, TOPICS, read_table, table_path
from skyledger.streaming import ingest
from skyledger.streaming.replay import backfill, backfilled_table


def decode_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the nine-field extract into typed columns and a validation status."""
    return feeds.decode_flight_lines(
        spark, table_path(data_dir, "flight_lines"), scratch_folder(spark, "decoded")
    )


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and empty values and malformed lines for each field of each extract and topic."""
    reports = [
        profile_field_validity(
            read_table(spark, data_dir, name), layout, text_col
        ).select(F.lit(name).alias("input_table"), "*")
        for name, (text_col, layout) in TEXT_TABLES.items()
    ]
    return functools.reduce(DataFrame.unionByName, reports)


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect topic outages longer than a normal overnight gap, with the message count on recovery."""
    topic_dfs = [
        read_table(spark, data_dir, name).withColumn("topic", F.lit(name))
        for name in TOPICS
    ]
    return detect_feed_outages(functools.reduce(DataFrame.unionByName, topic_dfs))


def export_flight_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each flight record as an extract line, a delay message and a route message."""
    return feeds.export_flight_feeds(
        spark, table_path(data_dir, "flights"), scratch_folder(spark, "feeds")
    )


def flight_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all monthly deliveries and return the latest version of each flight."""
    output_dir = scratch_folder(spark, "corrections")
    return deliveries.flight_corrections_upsert(
        spark, table_path(data_dir, "flights"), output_dir
    )


def stream_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all well-formed delay messages into a typed table."""
    return backfilled_table(
        spark, ingest.stream_flight_ingest, data_dir, "delay_messages"
    )


def stream_distinct_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the messages on the leg topic."""
    output_dir = scratch_folder(spark, "distinct-legs")
    backfill(
        spark,
        ingest.stream_distinct_legs,
        [table_path(data_dir, "leg_messages")],
        output_dir,
    )
    return spark.read.parquet(storage.join(output_dir, "table"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete and late-arriving messages per hour on the leg topic."""
    return backfilled_table(spark, ingest.stream_feed_health, data_dir, "leg_messages")
