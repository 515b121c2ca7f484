"""Streaming delay aggregations over the delay topic. All messages are counted, including late and duplicate ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.functions.formatting import two_decimals
from skyledger.functions.means import rounded_mean, round_mean
from skyledger.operators import delays
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.delays import MeanDelay
from skyledger.operators.sketches import delay_quantiles
from skyledger.schema import DELAY_LAYOUT, WIDE_LAYOUT
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.text import write_keyed_text
from skyledger.sources.lines import read_flights
from skyledger.sources.topics import read_flight_stream
from skyledger.streaming.runner import (
    CATCH_UP,
    REFRESH_INTERVAL,
    SnapshotWriter,
    Trigger,
    snapshot_stream,
    upsert_stream,
)

_HISTORY_SCHEMA = (
    "origin string, dest string, carrier string, history_flights bigint, total double"
)


def _running_mean_delays(
    spark: SparkSession, topic: str, report: MeanDelay
) -> DataFrame:
    return delays.mean_delay(
        read_flight_stream(spark, topic, DELAY_LAYOUT, report.fields), report
    )


def _write_means(
    means: DataFrame, folder: str, keys: Sequence[str], order: Sequence[str] | None
) -> None:
    write_keyed_text(
        means,
        folder,
        keys,
        two_decimals(F.col("avg_delay")),
        order=order,
        separator=" ",
    )


def _mean_snapshot_writer(
    keys: Sequence[str], order: Sequence[str] | None = None
) -> SnapshotWriter:
    return lambda table, folder: _write_means(table.read(), folder, keys, order)


def stream_mean_delay(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    report: MeanDelay,
    trigger: Trigger = REFRESH_INTERVAL,
    snapshot: bool = True,
    mirror: str | None = None,
) -> StreamingQuery:
    """Upsert a report's running means into a table. With ``snapshot``, also write them as ``keys avg_delay`` lines."""
    means = _running_mean_delays(spark, topic, report).drop("flights")
    snapshot_writer = _mean_snapshot_writer(report.keys) if snapshot else None
    return upsert_stream(
        means, output, report.keys, trigger, snapshot=snapshot_writer, mirror=mirror
    )


def stream_weekday_arrival_delay(
    spark: SparkSession, topic: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain the mean arrival delay for each day of the week.

    Days with no messages default to 0.00, and the snapshot is written even if no data has arrived yet.
    """
    means = _running_mean_delays(spark, topic, delays.WEEKDAY_ARRIVAL)
    snapshot_dir = storage.join(output, "snapshot")
    layout = ["weekday"], ["day_of_week"]

    def initialize_snapshot() -> None:
        if not storage.exists(spark, snapshot_dir):
            _write_means(
                delays.weekday_board(spark.createDataFrame([], means.schema).limit(0)),
                snapshot_dir,
                *layout,
            )

    if trigger is not CATCH_UP:
        initialize_snapshot()
    query = snapshot_stream(
        means,
        output,
        delays.weekday_board,
        trigger,
        snapshot=_mean_snapshot_writer(*layout),
    )
    if trigger is CATCH_UP:
        initialize_snapshot()
    return query


def stream_carrier_ranking(
    spark: SparkSession, topic: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain a snapshot of all carriers ranked by mean arrival delay, lowest first.

    ``<output>/table`` stores the underlying means, which ``rank_carriers`` ranks in the same order.
    """
    means = _running_mean_delays(spark, topic, delays.CARRIER_ARRIVAL)
    snapshot_writer = _mean_snapshot_writer(["carrier"], order=["avg_delay", "carrier"])
    return upsert_stream(means, output, ["carrier"], trigger, snapshot=snapshot_writer)


def stream_top_carriers_per_airport(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
    k: int = 10,
) -> StreamingQuery:
    """Maintain each airport's ``k`` most punctual carriers. State is retained for carriers that leave the top ``k``."""
    report = delays.ORIGIN_CARRIER_DEPARTURE

    def select_top_carriers(means: DataFrame) -> DataFrame:
        return delays.top_k_by_punctuality(means, report, k).drop("flights")

    return snapshot_stream(
        _running_mean_delays(spark, topic, report), output, select_top_carriers, trigger
    )


def stream_route_delay_with_history(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    history: str,
    trigger: Trigger = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the mean arrival delay per route and carrier over the topic and the nine-field extract at ``history``.

    The extract is aggregated once into ``<output>/history``. The stream reads those totals as a second source, so its
    checkpoint prevents double counting after a restart.
    """
    report = delays.ROUTE_CARRIER_ARRIVAL
    history_dir = storage.join(output, "history")
    if not storage.is_finished(spark, history_dir):
        df = filter_complete_rows(
            read_flights(spark, history, WIDE_LAYOUT, report.fields), report.fields
        )
        totals = df.groupBy(*report.keys).agg(
            F.count("*").alias("history_flights"), F.sum("arr_delay").alias("total")
        )
        write_result_table(totals, history_dir)
    live_rows = filter_complete_rows(
        read_flight_stream(spark, topic, DELAY_LAYOUT, report.fields), report.fields
    )
    history_flights = F.zeroifnull(F.sum("history_flights"))
    live_flights = F.count_if(F.isnull("history_flights"))
    means = (
        spark.readStream.schema(_HISTORY_SCHEMA)
        .parquet(history_dir)
        .unionByName(
            live_rows.select(*report.keys, F.col("arr_delay").alias("total")),
            allowMissingColumns=True,
        )
        .groupBy(*report.keys)
        .agg(
            history_flights.alias("history_flights"),
            live_flights.alias("live_flights"),
            rounded_mean(F.sum("total"), history_flights + live_flights).alias(
                "avg_delay"
            ),
        )
    )
    return upsert_stream(means, output, report.keys, trigger)


def stream_daily_airport_delay(
    spark: SparkSession, topic: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain daily departure counts and mean departure delay per airport. Late messages update their flight date."""
    messages = read_flight_stream(
        spark, topic, DELAY_LAYOUT, ["origin", "flight_date", "dep_delay"]
    )
    daily_stats = (
        filter_complete_rows(messages, ["origin", "flight_date"])
        .groupBy("origin", "flight_date")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(F.isnull("dep_delay")).alias("without_delay"),
            round_mean(F.avg("dep_delay")).alias("avg_delay"),
        )
    )
    return upsert_stream(daily_stats, output, ["flight_date", "origin"], trigger)


def stream_approx_delay_quantiles(
    spark: SparkSession, topic: str, output: str, *, trigger: Trigger = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain each carrier's approximate median and p95 arrival delay. State is one small sketch per carrier."""
    messages = read_flight_stream(
        spark, topic, DELAY_LAYOUT, delays.CARRIER_ARRIVAL.fields
    )
    return upsert_stream(
        delay_quantiles(messages, "carrier", "arr_delay", (50, 95)),
        output,
        ["carrier"],
        trigger,
    )
