"""Batch and streaming queries on best legs and the itineraries built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.jobs import deliveries
from skyledger.jobs import trips as jobs
from skyledger.operators import itineraries, legs, trip_search
from skyledger.schema import LEG_LAYOUT
from skyledger.scratch import materialize, scratch_folder
from skyledger.sinks.versioned import job_table
from skyledger.sources.lines import decode_lines, read_flights
from skyledger.sources.tables import read_table, table_path
from skyledger.streaming import legs as streams
from skyledger.streaming.replay import StreamingJob, backfilled_table, replay_in_order


def _read_leg_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flights(spark, table_path(data_dir, "leg_lines"), LEG_LAYOUT)


def _materialize_best_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the best legs so a search does not decode the extract again for each leg of a trip."""
    return materialize(legs.best_legs(_read_leg_extract(spark, data_dir)), "best-legs")


def _build_best_leg_table(spark: SparkSession, data_dir: str) -> str:
    table_dir = scratch_folder(spark, "best-legs")
    jobs.store_best_legs(_read_leg_extract(spark, data_dir), table_dir)
    return table_dir


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_requests")


def _replay_legs(
    spark: SparkSession, job: StreamingJob, data_dir: str, **options
) -> str:
    return replay_in_order(
        job, read_table(spark, data_dir, "leg_messages"), F.col("message_id"), **options
    )


def best_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least delayed flight per route, date and half-day slot."""
    return jobs.best_legs(
        spark, table_path(data_dir, "leg_lines"), scratch_folder(spark, "best-legs")
    )


def backup_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three least delayed flights per route, date and half-day slot."""
    return legs.backup_legs(_read_leg_extract(spark, data_dir))


def incremental_best_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best legs incrementally, merging one delivery at a time."""
    output_dir = scratch_folder(spark, "best-legs")
    return deliveries.incremental_best_legs(
        spark, table_path(data_dir, "leg_lines"), output_dir
    )


def best_legs_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the best legs from the extract and the topic, returning the mismatched keys."""
    messages = decode_lines(
        read_table(spark, data_dir, "leg_messages"), LEG_LAYOUT, text="payload"
    )
    return legs.reconcile_best_legs(
        legs.best_legs(_read_leg_extract(spark, data_dir)), legs.best_legs(messages)
    )


def lookup_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored best leg for each lookup key, omitting unmatched keys."""
    lookups_path = table_path(data_dir, "leg_lookups")
    output_dir = scratch_folder(spark, "lookups")
    return jobs.lookup_legs(
        spark, _build_best_leg_table(spark, data_dir), lookups_path, output_dir
    )


def find_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the best morning leg and the best afternoon leg two days later."""
    requests_path = table_path(data_dir, "trip_requests")
    output_dir = scratch_folder(spark, "itineraries")
    return jobs.find_itineraries(
        spark, _build_best_leg_table(spark, data_dir), requests_path, output_dir
    )


def itinerary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's itinerary as a human-readable report."""
    results = itineraries.find_itineraries(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )
    return itineraries.itinerary_report(results).select("request_id", "report")


def two_leg_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two-leg itineraries that can be built from the best legs."""
    return itineraries.two_leg_itineraries(_materialize_best_legs(spark, data_dir))


def stopover_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and delays by stopover and date."""
    return itineraries.stopover_trip_summary(
        legs.best_legs(_read_leg_extract(spark, data_dir))
    )


def best_stopover(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the stopover that minimizes total delay."""
    return trip_search.best_stopover(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )


def stopover_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stopover, summarize the requests that would have no itinerary or extra delay if it closed."""
    return trip_search.stopover_closure_impact(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )


def flexible_date_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the least delayed itinerary starting within three days of the requested date."""
    return trip_search.flexible_date_itineraries(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )


def next_available_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the itinerary with the earliest connecting flight at least two days later."""
    return trip_search.next_available_itineraries(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )


def multi_leg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, compute the minimum total delay with two, three and four legs."""
    return trip_search.multi_leg_trips(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )


def trip_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip availability and delay for each requested (origin, stopover, dest) combination."""
    return trip_search.trip_reliability(
        _materialize_best_legs(spark, data_dir), _read_requests(spark, data_dir)
    )


def unmet_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing legs that leave requests without an itinerary."""
    return trip_search.unmet_trip_demand(
        _read_leg_extract(spark, data_dir), _read_requests(spark, data_dir)
    )


def stream_best_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-leg table maintained by the leg stream."""
    return backfilled_table(spark, streams.stream_best_legs, data_dir, "leg_messages")


def stream_best_leg_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of messages that set a new minimum delay for their leg key."""
    return job_table(
        spark, _replay_legs(spark, streams.stream_best_leg_changes, data_dir)
    ).read()


def live_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested itineraries using the best-leg table that the leg stream maintains across restarts."""
    output_dir = _replay_legs(spark, streams.stream_best_legs, data_dir, snapshot=False)
    return jobs.live_itineraries(
        spark,
        storage.join(output_dir, "table"),
        table_path(data_dir, "trip_requests"),
        output_dir,
    )


def stream_trip_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each request after processing both the request and leg streams."""
    results = backfilled_table(
        spark, streams.stream_trip_watch, data_dir, "leg_messages", "trip_requests"
    )
    return results.select(*itineraries.BRIEF_ANSWER_COLUMNS)
