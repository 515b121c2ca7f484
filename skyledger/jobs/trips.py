"""Jobs that write best-leg tables and answer trip requests from them.

The best-leg table can come from the batch job, the incremental merge or the streaming job.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.functions.formatting import format_flight_line
from skyledger.functions.schedule import AFTERNOON, MORNING, month_start
from skyledger.operators import itineraries, legs
from skyledger.operators.days import collect_flight_days, filter_by_days
from skyledger.operators.legs import (
    BEST_LEG_COLUMNS,
    KEY_COLUMNS,
    LEG_KEY,
    MONTH_PARTITION,
)
from skyledger.schema import LEG_LAYOUT
from skyledger.sinks.tables import mirror_rows, write_result_table
from skyledger.sinks.text import write_keyed_text
from skyledger.sinks.versioned import VersionedTable
from skyledger.sources.lines import read_flights
from skyledger.sources.tables import read_best_legs, read_stored


def store_best_legs(flights: DataFrame, table: str) -> DataFrame:
    """Write the best legs of ``flights``, partitioned by month and sorted by key so lookups skip most other days."""
    best_df = legs.best_legs(flights).withColumn(
        MONTH_PARTITION, month_start("flight_date")
    )
    # Rebalance by date, or every task would write a small file to every month partition. The hint splits skewed dates.
    sorted_df = best_df.hint("rebalance", "flight_date").sortWithinPartitions(
        MONTH_PARTITION, *LEG_KEY
    )
    return write_result_table(sorted_df, table, partition_by=[MONTH_PARTITION]).select(
        *BEST_LEG_COLUMNS
    )


def best_legs(
    spark: SparkSession, lines: str, output: str, *, mirror: str | None = None
) -> DataFrame:
    """Find the best legs in a seven-field extract, and write ``<output>/table`` and a ``key<TAB>flight`` report."""
    legs_df = store_best_legs(
        read_flights(spark, lines, LEG_LAYOUT), storage.join(output, "table")
    )
    write_keyed_text(
        legs_df,
        storage.join(output, "report"),
        KEY_COLUMNS,
        format_flight_line(LEG_LAYOUT),
    )
    if mirror:
        mirror_rows(legs_df, mirror)
    return legs_df


def _answer_requests(legs_df: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    pruned_df = filter_by_days(
        legs_df, collect_flight_days(requests, (0, itineraries.GAP_DAYS))
    )
    return write_result_table(
        itineraries.find_itineraries(pruned_df, requests),
        storage.join(output, "answers"),
    )


def find_itineraries(
    spark: SparkSession, table: str, requests: str, output: str
) -> DataFrame:
    """Answer trip requests from a best-leg table, reading only the required dates, and write ``<output>/answers``."""
    return _answer_requests(
        read_best_legs(spark, table), read_stored(spark, requests), output
    )


def live_itineraries(
    spark: SparkSession, table: str, requests: str, output: str
) -> DataFrame:
    """Answer trip requests from the streaming leg table's latest committed version, and write ``<output>/answers``.

    Only the requested legs are looked up. The stream can keep running: both legs of every trip come from the same
    snapshot of the table.
    """
    requests_df = read_stored(spark, requests)
    return _answer_requests(
        VersionedTable(spark, table).read(
            among=itineraries.get_required_leg_keys(requests_df).distinct()
        ),
        requests_df,
        output,
    )


def lookup_legs(
    spark: SparkSession, table: str, lookups: str, output: str
) -> DataFrame:
    """Fetch the best leg for each row of a table of lookups, and write ``<output>/answers``."""
    lookups_df = read_stored(spark, lookups)
    answers_df = legs.lookup_legs(
        filter_by_days(read_best_legs(spark, table), collect_flight_days(lookups_df)),
        lookups_df,
    )
    return write_result_table(answers_df, storage.join(output, "answers"))


def find_trip(
    spark: SparkSession,
    table: str,
    origin: str,
    stopover: str,
    dest: str,
    date: datetime.date,
) -> str:
    """Return the report for one trip, using two point lookups in a best-leg table."""
    legs_df = read_best_legs(spark, table)
    second_date = date + datetime.timedelta(days=itineraries.GAP_DAYS)
    trip_legs_df = legs.lookup_leg(
        legs_df, origin, stopover, date, MORNING
    ).unionByName(legs.lookup_leg(legs_df, stopover, dest, second_date, AFTERNOON))
    trip_columns = dict(
        zip(itineraries.TRIP_KEY, map(F.lit, (origin, stopover, dest, date)))
    )
    request_df = (
        spark.range(1, numPartitions=1).toDF("request_id").withColumns(trip_columns)
    )
    return (
        itineraries.itinerary_report(
            itineraries.find_itineraries(trip_legs_df, request_df)
        )
        .first()
        .report
    )
