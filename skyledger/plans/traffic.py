"""Queries on airport and route traffic."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import models as model_jobs
from skyledger.jobs import traffic as jobs
from skyledger.operators import traffic
from skyledger.operators.sketches import frequent_routes
from skyledger.scratch import scratch_folder
from skyledger.sources.tables import read_table, table_path
from skyledger.streaming import traffic as streams
from skyledger.streaming.replay import backfilled_table


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures plus arrivals per airport from the nine-field extract."""
    return jobs.airport_traffic(
        spark, table_path(data_dir, "flight_lines"), scratch_folder(spark, "traffic")
    )


def route_extract_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures plus arrivals per airport from the route extract."""
    return jobs.route_extract_traffic(
        spark, table_path(data_dir, "route_lines"), scratch_folder(spark, "traffic")
    )


def airport_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by traffic."""
    return jobs.airport_popularity(
        spark, table_path(data_dir, "flights"), scratch_folder(spark, "popularity")
    )


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports."""
    return traffic.top_airports(read_table(spark, data_dir, "flights"))


def monthly_airport_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's monthly traffic and rank, with the previous month's values."""
    return traffic.monthly_airport_ranks(read_table(spark, data_dir, "flights"))


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, destination and carrier counts, and mean delays in one row per airport."""
    return traffic.airport_scorecard(read_table(spark, data_dir, "flights"))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct services departing each airport."""
    output_dir = scratch_folder(spark, "services")
    return model_jobs.approx_distinct_services(
        spark, table_path(data_dir, "flights"), output_dir
    )


def stream_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports on the route topic."""
    return backfilled_table(
        spark, streams.stream_top_airports, data_dir, "route_messages"
    )


def stream_approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for routes with about 0.2% or more of the messages on the route topic."""
    summary = backfilled_table(
        spark, streams.stream_approx_busiest_routes, data_dir, "route_messages"
    )
    return frequent_routes(summary, streams.BUSY_ROUTE_SHARE)
