"""Publishers for unkeyed messages. A delivery failure fails the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.address import KAFKA, Address
from skyledger.functions.formatting import (
    format_flight_line,
    any_field_contains_delimiter,
)
from skyledger.schema import Layout
from skyledger.sinks.quarantine import send_with_quarantine
from skyledger.sources.tables import MESSAGE_SCHEMA


def _next_message_id(spark: SparkSession, address: Address) -> int:
    if not storage.exists(spark, address.folder):
        return 0
    messages = spark.read.load(address.folder, address.format, MESSAGE_SCHEMA)
    return messages.agg(F.coalesce(F.max("message_id") + 1, F.lit(0))).first()[0]


def publish_payloads(df: DataFrame, topic: str, payload: Column) -> None:
    """Publish one message per row to a Kafka topic, or append it to a directory that ``read_messages`` can stream.

    Kafka delivery is at-least-once: a retried task resends its messages.
    """
    address = Address.parse(topic)
    options = address.options
    if address.format == KAFKA:
        options = {"topic": address.topic, "kafka.acks": "all", **options}
    if address.format in (KAFKA, "text"):
        messages = df.select(payload.alias("value"))
    else:
        messages = df.select(
            (
                F.monotonically_increasing_id()
                + _next_message_id(df.sparkSession, address)
            ).alias("message_id"),
            F.current_timestamp().alias("published_at"),
            payload.alias("payload"),
        )
    messages.write.save(address.folder, address.format, mode="append", **options)


def publish_flights(
    flights: DataFrame, topic: str, layout: Layout, quarantine_path: str | None = None
) -> int:
    """Publish each typed flight as a comma-separated message in ``layout`` and return the quarantined count.

    Flights with a delimiter in a field go to the table at ``quarantine_path``, or fail the job if it is not set.
    """
    delimiter_error = F.raise_error(
        "A code holds a comma or a line break, and there is no quarantine for its flight"
    )
    payload = F.when(any_field_contains_delimiter(layout), delimiter_error).otherwise(
        format_flight_line(layout)
    )
    if quarantine_path:
        return send_with_quarantine(
            flights,
            layout,
            quarantine_path,
            lambda df: publish_payloads(df, topic, payload),
        )
    publish_payloads(flights, topic, payload)
    return 0
