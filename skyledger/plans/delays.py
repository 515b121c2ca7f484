"""Batch and streaming queries on flight delays."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import delays as jobs
from skyledger.jobs import deliveries
from skyledger.operators import delays, profiles, sketches
from skyledger.operators.delays import MeanDelay
from skyledger.schema import WIDE_LAYOUT
from skyledger.scratch import scratch_folder
from skyledger.sources.lines import read_flights
from skyledger.sources.tables import read_table, table_path
from skyledger.streaming import delays as streams
from skyledger.streaming.replay import backfilled_table


def _run_delay_report(
    spark: SparkSession, data_dir: str, report: MeanDelay
) -> DataFrame:
    output = scratch_folder(spark, report.name)
    return jobs.mean_delay_report(
        spark, table_path(data_dir, "flight_lines"), output, report=report
    )


def _top_ten(spark: SparkSession, data_dir: str, report: MeanDelay) -> DataFrame:
    return delays.top_k_by_punctuality(
        delays.mean_delay(read_table(spark, data_dir, "flights"), report), report
    )


def _backfill_delay_report(
    spark: SparkSession, data_dir: str, report: MeanDelay, **options
) -> DataFrame:
    return backfilled_table(
        spark,
        streams.stream_mean_delay,
        data_dir,
        "delay_messages",
        report=report,
        **options
    )


def carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per carrier."""
    return _run_delay_report(spark, data_dir, delays.CARRIER_ARRIVAL)


def weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per day of the week."""
    return _run_delay_report(spark, data_dir, delays.WEEKDAY_ARRIVAL)


def origin_carrier_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per origin and carrier."""
    return _run_delay_report(spark, data_dir, delays.ORIGIN_CARRIER_DEPARTURE)


def route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per route."""
    return _run_delay_report(spark, data_dir, delays.ROUTE_DEPARTURE)


def route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per route."""
    return _run_delay_report(spark, data_dir, delays.ROUTE_ARRIVAL)


def route_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per route and carrier."""
    return _run_delay_report(spark, data_dir, delays.ROUTE_CARRIER_ARRIVAL)


def delay_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six mean-delay reports and return their union."""
    return jobs.delay_tables_refresh(
        spark, table_path(data_dir, "flight_lines"), scratch_folder(spark, "refresh")
    )


def rejected_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows rejected by each mean-delay report."""
    fields = delays.get_required_fields(*delays.REPORTS)
    return delays.rejected_row_counts(
        read_flights(spark, table_path(data_dir, "flight_lines"), WIDE_LAYOUT, fields)
    )


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay."""
    return _top_ten(spark, data_dir, delays.CARRIER_ARRIVAL)


def top_carriers_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean departure delay at each airport."""
    return _top_ten(spark, data_dir, delays.ORIGIN_CARRIER_DEPARTURE)


def top_destinations_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest mean departure delay from each airport."""
    return _top_ten(spark, data_dir, delays.ROUTE_DEPARTURE)


def top_carriers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay on each route."""
    return _top_ten(spark, data_dir, delays.ROUTE_CARRIER_ARRIVAL)


def incremental_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per route and carrier, merged incrementally from monthly deliveries."""
    output = scratch_folder(spark, "route-delay")
    return deliveries.incremental_route_delay(
        spark, table_path(data_dir, "flights"), output
    )


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay by month, carrier and origin, with all subtotals."""
    return profiles.delay_rollup(read_table(spark, data_dir, "flights"))


def rolling_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 28-day rolling and cumulative mean arrival delay per route."""
    return profiles.rolling_route_delay(read_table(spark, data_dir, "flights"))


def carrier_delay_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's arrival delay with that of other carriers on the same routes and days."""
    return profiles.carrier_delay_against_peers(read_table(spark, data_dir, "flights"))


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's weekday and hour combinations by mean departure delay."""
    return profiles.departure_hour_profile(read_table(spark, data_dir, "flights"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of arrival delay per route."""
    return profiles.route_delay_percentiles(read_table(spark, data_dir, "flights"))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of days with severe departure delays at each airport."""
    return profiles.find_disruption_streaks(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 departure delay per airport."""
    return sketches.delay_quantiles(
        read_table(spark, data_dir, "flights"), "origin", "dep_delay", (50, 90, 99)
    )


def stream_weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean arrival delay for each of the seven days of the week."""
    return backfilled_table(
        spark, streams.stream_weekday_arrival_delay, data_dir, "delay_messages"
    )


def stream_origin_carrier_departure_delay(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the running mean departure delay per origin and carrier."""
    return _backfill_delay_report(spark, data_dir, delays.ORIGIN_CARRIER_DEPARTURE)


def stream_route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean departure delay per route."""
    return _backfill_delay_report(spark, data_dir, delays.ROUTE_DEPARTURE)


def stream_route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean arrival delay per route."""
    return _backfill_delay_report(spark, data_dir, delays.ROUTE_ARRIVAL, snapshot=False)


def stream_route_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean arrival delay per route and carrier."""
    return _backfill_delay_report(spark, data_dir, delays.ROUTE_CARRIER_ARRIVAL)


def stream_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all carriers by running mean arrival delay."""
    return delays.rank_carriers(
        backfilled_table(
            spark, streams.stream_carrier_ranking, data_dir, "delay_messages"
        )
    )


def stream_top_carriers_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top ten carriers by punctuality at each airport."""
    return backfilled_table(
        spark, streams.stream_top_carriers_per_airport, data_dir, "delay_messages"
    )


def stream_route_delay_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per route and carrier, bootstrapped from the extract and updated from the topic."""
    history_path = table_path(data_dir, "flight_lines")
    return backfilled_table(
        spark,
        streams.stream_route_delay_with_history,
        data_dir,
        "delay_messages",
        history=history_path,
    )


def stream_daily_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departures and mean delay per airport, counting late-arriving messages on their event date."""
    return backfilled_table(
        spark, streams.stream_daily_airport_delay, data_dir, "delay_messages"
    )


def stream_approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running estimates of the median and tail percentiles of arrival delay per carrier."""
    return backfilled_table(
        spark, streams.stream_approx_delay_quantiles, data_dir, "delay_messages"
    )
