"""Queries over the zipped CSV archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.jobs import archives, chains
from skyledger.operators.itineraries import BRIEF_ANSWER_COLUMNS
from skyledger.scratch import scratch_folder
from skyledger.sinks.versioned import job_table
from skyledger.sources.tables import read_table, table_path
from skyledger.streaming import ingest
from skyledger.streaming.replay import replay_in_order

# Default archive year for the trip search.
TRIP_YEAR = "2008"


def _archive_root(data_dir: str) -> str:
    return table_path(data_dir, "flight_archives")


def archive_route_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the origin and dest of every record in the valid archives."""
    return archives.archive_route_extract(
        spark, _archive_root(data_dir), scratch_folder(spark, "route-extract")
    )


def archive_leg_extract(
    spark: SparkSession, data_dir: str, year: str = TRIP_YEAR
) -> DataFrame:
    """Extract the seven typed leg fields from every record archived under ``year``."""
    return archives.archive_leg_extract(
        spark, _archive_root(data_dir), year, scratch_folder(spark, "leg-extract")
    )


def archive_leg_publish(
    spark: SparkSession, data_dir: str, year: str = TRIP_YEAR
) -> DataFrame:
    """Publish a leg message for every record archived under ``year`` and return the messages."""
    output = scratch_folder(spark, "leg-publish")
    return archives.archive_leg_publish(
        spark, _archive_root(data_dir), year, storage.join(output, "topic"), output
    )


def archive_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all archives to a typed flight table."""
    return archives.archive_flight_table(
        spark, _archive_root(data_dir), scratch_folder(spark, "flight-table")
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable, complete or a duplicate delivery."""
    return archives.archive_audit(
        spark, _archive_root(data_dir), scratch_folder(spark, "audit")
    )


def archive_to_itineraries(
    spark: SparkSession, data_dir: str, year: str = TRIP_YEAR
) -> DataFrame:
    """Build itineraries for the trip requests directly from one year's archives."""
    requests_path = table_path(data_dir, "trip_requests")
    output = scratch_folder(spark, "trip-search")
    return chains.archive_to_itineraries(
        spark, _archive_root(data_dir), year, requests_path, output
    ).select(*BRIEF_ANSWER_COLUMNS)


def archive_to_live_best_legs(
    spark: SparkSession, data_dir: str, year: str = TRIP_YEAR
) -> DataFrame:
    """Publish one year's archives, stream the messages and return the resulting best-leg table."""
    return chains.archive_to_live_best_legs(
        spark, _archive_root(data_dir), year, scratch_folder(spark, "live-legs")
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives in arrival order and return the load log."""
    archives_df = read_table(spark, data_dir, "flight_archives")
    output = replay_in_order(
        ingest.stream_archive_ingest, archives_df, F.unix_seconds("received_at")
    )
    return job_table(spark, output).read().select("archive_path", "status", "legs")
