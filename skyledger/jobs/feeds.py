"""Jobs that parse text into typed flights and export typed flights as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.operators.feeds import format_feed_messages, unwritable_flights
from skyledger.schema import WIDE_LAYOUT
from skyledger.scratch import force_evaluation
from skyledger.session import run_concurrently
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.text import write_lines
from skyledger.sinks.topics import publish_payloads
from skyledger.sources.lines import OK, validate_lines, read_lines
from skyledger.sources.tables import read_stored


def decode_flight_lines(
    spark: SparkSession, lines: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Decode a nine-field extract into ``<output>/table``, and copy malformed lines to ``<output>/quarantine``.

    The text is parsed once: the table keeps the raw text of malformed lines only, and the quarantine is derived from
    it. With ``strict``, an initial validation pass fails the job on any malformed line, leaving existing output intact.
    """
    raw_lines = read_lines(spark, lines)
    if strict:
        force_evaluation(validate_lines(raw_lines, WIDE_LAYOUT, strict=True))
    validated = validate_lines(raw_lines, WIDE_LAYOUT)
    is_malformed = F.col("status") != OK
    decoded = validated.select(
        "source_file",
        "status",
        *WIDE_LAYOUT,
        F.when(is_malformed, F.col("line")).alias("line")
    )
    stored = write_result_table(decoded, storage.join(output, "table"))
    quarantine = stored.filter(is_malformed).select("source_file", "status", "line")
    write_result_table(quarantine, storage.join(output, "quarantine"))
    return stored.drop("line")


def export_flight_feeds(
    spark: SparkSession,
    flights: str,
    output: str,
    *,
    delay_topic: str | None = None,
    route_topic: str | None = None
) -> DataFrame:
    """Write a flight table as the nine-field extract ``<output>/extract``, and publish its delay and route messages.

    The topics default to folders under ``output``. Flights whose codes contain a delimiter go to
    ``<output>/quarantine``.
    """
    table = read_stored(spark, flights)
    feeds = format_feed_messages(table)
    run_concurrently(
        spark,
        lambda: write_result_table(
            unwritable_flights(table), storage.join(output, "quarantine")
        ),
        lambda: write_lines(feeds, storage.join(output, "extract"), "wide_line"),
        lambda: publish_payloads(
            feeds,
            delay_topic or storage.join(output, "delay_topic"),
            F.col("delay_payload"),
        ),
        lambda: publish_payloads(
            feeds,
            route_topic or storage.join(output, "route_topic"),
            F.col("route_payload"),
        ),
    )
    return feeds
