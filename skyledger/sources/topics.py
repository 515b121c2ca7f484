"""Streaming readers for Kafka and file-based topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.address import KAFKA, Address
from skyledger.schema import Layout
from skyledger.sources.lines import decode_lines
from skyledger.sources.tables import MESSAGE_SCHEMA, REQUEST_SCHEMA

# Kafka offsets are only unique within a partition, so message IDs encode the partition number in their low bits.
_PARTITION_BITS = 16


def _read_folder(spark: SparkSession, address: Address, schema: str) -> DataFrame:
    return spark.readStream.load(
        address.folder, format=address.format, schema=schema, **address.options
    )


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """Stream ``message_id``, ``published_at`` and ``payload`` from a topic, starting with its earliest message.

    The topic is a Kafka address, a directory of message files or, with ``?format=text``, a directory of text files
    with one message per line. ``message_id`` is null for text files.
    """
    address = Address.parse(topic)
    if address.format == KAFKA:
        options = {
            "subscribe": address.topic,
            "startingOffsets": "earliest",
            **address.options,
        }
        return spark.readStream.load(format=KAFKA, **options).select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("timestamp").alias("published_at"),
            F.col("value").cast("string").alias("payload"),
        )
    if address.format == "text":
        return _read_folder(spark, address, "value string").select(
            F.lit(None).cast("bigint").alias("message_id"),
            F.col("_metadata.file_modification_time").alias("published_at"),
            F.col("value").alias("payload"),
        )
    return _read_folder(spark, address, MESSAGE_SCHEMA)


def read_flight_stream(
    spark: SparkSession, topic: str, layout: Layout, fields: Sequence[str] | None = None
) -> DataFrame:
    """Stream messages from a topic, adding the typed ``fields`` (all by default) parsed from each payload."""
    return decode_lines(read_messages(spark, topic), layout, fields, text="payload")


def read_request_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the trip requests that arrive as files in ``path``."""
    return _read_folder(spark, Address.parse(path), REQUEST_SCHEMA)
