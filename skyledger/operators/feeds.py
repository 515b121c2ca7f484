"""Serialize typed flights into feed lines and messages for downstream jobs, and detect feed outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.formatting import (
    field_text,
    any_field_contains_delimiter,
    join_fields,
)
from skyledger.functions.schedule import epoch_hour, utc_date, utc_hour
from skyledger.schema import DELAY_LAYOUT, ROUTE_LAYOUT, WIDE_LAYOUT

_FEED_LAYOUTS = {
    "wide_line": WIDE_LAYOUT,
    "delay_payload": DELAY_LAYOUT,
    "route_payload": ROUTE_LAYOUT,
}


def unwritable_flights(flights: DataFrame) -> DataFrame:
    """Return flights with a comma or line break in a code, which the unquoted feed formats cannot represent."""
    return flights.filter(any_field_contains_delimiter(DELAY_LAYOUT))


def format_feed_messages(flights: DataFrame) -> DataFrame:
    """Serialize each writable flight as ``wide_line``, ``delay_payload`` and ``route_payload``.

    ``flight_id`` is kept as the first column if present. ``carrier_alt`` is left empty.
    """
    payloads = (
        join_fields(map(field_text, layout)).alias(name)
        for name, layout in _FEED_LAYOUTS.items()
    )
    writable = flights.filter(~any_field_contains_delimiter(DELAY_LAYOUT)).withColumn(
        "carrier_alt", F.lit("")
    )
    return writable.select(*{"flight_id"}.intersection(flights.columns), *payloads)


def detect_feed_outages(messages: DataFrame, min_hours: int = 8) -> DataFrame:
    """Find gaps of at least ``min_hours`` full clock hours in which a ``topic`` had no messages.

    ``burst`` is the message count in the first hour after the gap: a backlog indicates that messages were delayed
    rather than lost. Messages are pre-aggregated by hour, so the window sorts only each topic's hourly counts.
    """
    hourly = messages.groupBy("topic", epoch_hour("published_at").alias("hour")).agg(
        F.count("*").alias("burst")
    )
    gap_start = F.lag("hour").over(Window.partitionBy("topic").orderBy("hour")) + 1
    gaps = hourly.withColumn("start", gap_start).select(
        "topic",
        utc_date(F.col("start")).alias("start_date"),
        utc_hour(F.col("start")).alias("start_hour"),
        (F.col("hour") - F.col("start")).alias("silent_hours"),
        "burst",
    )
    return gaps.filter(F.col("silent_hours") >= min_hours)
