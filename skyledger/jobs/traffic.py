"""Airport traffic reports. Each writes a Parquet ``table`` and an ``airport<TAB>flights`` text ``report``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import storage
from skyledger.operators import traffic
from skyledger.schema import ROUTE_LAYOUT, WIDE_LAYOUT
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.text import write_keyed_text
from skyledger.sources.lines import read_flights
from skyledger.sources.tables import read_stored


def _write_counts(counts: DataFrame, output: str, sort_col: str) -> DataFrame:
    stored = write_result_table(counts, storage.join(output, "table"))
    write_keyed_text(
        stored, storage.join(output, "report"), ["airport"], "flights", order=[sort_col]
    )
    return stored


def airport_traffic(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Count departures plus arrivals per airport in a nine-field extract."""
    flights = read_flights(spark, lines, WIDE_LAYOUT, ROUTE_LAYOUT)
    return _write_counts(traffic.airport_traffic(flights), output, "airport")


def route_extract_traffic(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Count departures plus arrivals per airport in a two-field route extract."""
    return _write_counts(
        traffic.airport_traffic(read_flights(spark, lines, ROUTE_LAYOUT)),
        output,
        "airport",
    )


def airport_popularity(spark: SparkSession, flights: str, output: str) -> DataFrame:
    """Rank all airports in a flight table by traffic, busiest first."""
    return _write_counts(
        traffic.airport_popularity(read_stored(spark, flights)), output, "rank"
    )
