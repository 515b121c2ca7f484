"""Jobs that convert zipped CSV archives to extracts, messages and tables.

Every job here unzips each archive once and records skipped archives, with the reason, in ``<output>/skipped``.
With ``strict``, any skipped archive fails the job before it writes or publishes anything else.
Records with a comma or line break in a code cannot be written to an extract and go to ``<output>/quarantine``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.functions.formatting import join_fields
from skyledger.functions.schedule import epoch_hour, utc_date
from skyledger.operators.cleaning import (
    extract_fields,
    extract_legs,
    extract_routes,
    mark_duplicates,
)
from skyledger.operators.skew import skew_join
from skyledger.schema import FLIGHT_FIELDS, LEG_LAYOUT, ROUTE_LAYOUT, Layout
from skyledger.scratch import materialize
from skyledger.sinks.files import write_summary
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.text import write_extract
from skyledger.sinks.topics import publish_payloads
from skyledger.sources.archives import (
    UnpackResult,
    inspect_archives,
    read_archive_years,
    read_archives,
    read_zipped_csv,
)

log = logging.getLogger(__name__)


class BadArchiveError(Exception):
    """Raised in strict mode when an archive is unreadable or missing a required column."""


def filter_accepted_records(
    unpacked: UnpackResult, output: str, strict: bool
) -> DataFrame:
    """Record skipped archives in ``<output>/skipped``, and return the records from accepted archives."""
    folder = storage.join(output, "skipped")
    if example := write_result_table(unpacked.skipped, folder).first():
        message = f"{example.archive_path} is bad ({example.reason}: {example.detail}); {folder} lists all such"
        if strict:
            raise BadArchiveError(message)
        log.info(message)
    return unpacked.records


def store_extract(flights: DataFrame, output: str, name: str, layout: Layout) -> None:
    """Write the extract to ``<output>/<name>``, and quarantine and count records that cannot be serialized."""
    quarantined = write_extract(
        flights, storage.join(output, name), layout, storage.join(output, "quarantine")
    )
    write_summary(flights.sparkSession, output, quarantined=quarantined)


def archive_route_extract(
    spark: SparkSession, root: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the records of all years as ``origin,dest`` lines to ``<output>/routes``."""
    routes = extract_routes(
        filter_accepted_records(
            read_zipped_csv(spark, root, ROUTE_LAYOUT), output, strict
        )
    )
    store_extract(routes, output, "routes", ROUTE_LAYOUT)
    return routes


def archive_leg_extract(
    spark: SparkSession, root: str, year: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the records from one year's folder as seven-field lines to ``<output>/legs``."""
    legs = extract_legs(
        filter_accepted_records(
            read_archive_years(spark, root, LEG_LAYOUT, [year]), output, strict
        )
    )
    store_extract(legs, output, "legs", LEG_LAYOUT)
    return legs


def archive_leg_publish(
    spark: SparkSession,
    root: str,
    year: str,
    topic: str,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish each record from one year's folder as a leg message, preserving the raw field values."""
    records = filter_accepted_records(
        read_archive_years(spark, root, LEG_LAYOUT, [year]), output, strict
    )
    messages = records.select(join_fields(map(F.col, LEG_LAYOUT)).alias("payload"))
    publish_payloads(messages, topic, F.col("payload"))
    return messages


def archive_flight_table(
    spark: SparkSession, root: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Convert all archives to the typed table ``<output>/table``, partitioned by ``flight_year``.

    Any job that takes a flight table can read it. ``loaded_on`` is the UTC date on which the record's archive was
    received. ``flight_id`` is a 62-bit hash of the archive path plus the record number, so it is stable as archives
    are added.
    """
    records = filter_accepted_records(
        read_zipped_csv(spark, root, numbered=True), output, strict
    )
    received_times = (
        read_archives(spark, root)
        .groupBy("archive_path")
        .agg(F.min("received_at").alias("received_at"))
    )
    flights = extract_fields(records, FLIGHT_FIELDS, keep=["archive_path", "record"])
    flights = skew_join(
        flights, received_times, ["archive_path"], "left", spread_by=["record"]
    ).select(
        "archive_path",
        *FLIGHT_FIELDS,
        (F.shiftrightunsigned(F.xxhash64("archive_path"), 2) + F.col("record")).alias(
            "flight_id"
        ),
        utc_date(epoch_hour("received_at")).alias("loaded_on"),
        F.year("flight_date").alias("flight_year"),
    )
    stored = write_result_table(
        flights, storage.join(output, "table"), partition_by=["flight_year"]
    )
    return stored.select("archive_path", *FLIGHT_FIELDS)


def archive_audit(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Check whether each archive is readable, complete or a duplicate, and write the results to ``<output>/table``."""
    audit_results = materialize(
        inspect_archives(read_archives(spark, root)), "verdicts"
    )
    return write_result_table(
        mark_duplicates(audit_results), storage.join(output, "table")
    ).drop("digest", "error")
