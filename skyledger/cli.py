"""Command-line interface: ``python -m skyledger <job> <arguments>``.

A job's positional parameters become CLI arguments, and its keyword-only parameters become options.
"""

import argparse
import datetime
import functools
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.jobs import (
    archives,
    chains,
    delays,
    deliveries,
    feeds,
    models,
    traffic,
    trips,
)
from skyledger.operators.delays import REPORTS
from skyledger.plans.catalog import named_queries
from skyledger.scratch import clear_scratch
from skyledger.session import get_or_create_session
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.versioned import VersionedTable
from skyledger.streaming import delays as delay_streams
from skyledger.streaming import ingest as ingest_streams
from skyledger.streaming import legs as leg_streams
from skyledger.streaming import traffic as traffic_streams
from skyledger.streaming.runner import CATCH_UP, Trigger

_CONVERTERS = {
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
    Trigger: lambda text: CATCH_UP if text == "catch-up" else text,
}

_PARAMETER_HELP = {
    "root": "folder of archives, filed as <year>/<name>.zip",
    "year": "name of the folder to read",
    "lines": "text file or folder of the extract",
    "flights": "table of typed flights",
    "requests": "Parquet folder of trip requests",
    "lookups": "table of routes, dates and slots",
    "data_dir": "folder with the tables as <name>.parquet",
    "topic": "folder of messages, <folder>?format=text or kafka://brokers/topic",
    "output": "folder for everything that the job writes",
    "trigger": "time between refreshes, or catch-up to process what is waiting and stop",
    "mirror": "keyed store that gets the rows too, such as cassandra://keyspace/table",
    "strict": "fail on bad input instead of setting it aside",
    "start": "first day to predict, as yyyy-mm-dd",
}


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query over a folder of tables, and write the result to ``<output>/table``."""
    return write_result_table(
        named_queries()[name](spark, data_dir), storage.join(output, "table")
    )


def compact_table(spark: SparkSession, table: str) -> str:
    """Compact a table maintained by a stopped stream or a merge job, and list its unused folders."""
    versioned = VersionedTable(spark, table)
    versioned.compact()
    return "\n".join(versioned.unused_folders())


_JOBS = (
    query,
    compact_table,
    archives.archive_route_extract,
    archives.archive_leg_extract,
    archives.archive_leg_publish,
    archives.archive_flight_table,
    archives.archive_audit,
    chains.archive_to_itineraries,
    chains.archive_to_live_best_legs,
    feeds.decode_flight_lines,
    feeds.export_flight_feeds,
    traffic.airport_traffic,
    traffic.route_extract_traffic,
    traffic.airport_popularity,
    delays.delay_tables_refresh,
    trips.best_legs,
    trips.lookup_legs,
    trips.find_itineraries,
    trips.live_itineraries,
    trips.find_trip,
    deliveries.incremental_route_delay,
    deliveries.incremental_best_legs,
    deliveries.flight_corrections_upsert,
    models.approx_distinct_services,
    models.airport_delay_clusters,
    models.airport_traffic_forecast,
    models.late_arrival_classifier,
    models.predicted_best_legs,
    traffic_streams.stream_top_airports,
    traffic_streams.stream_approx_busiest_routes,
    delay_streams.stream_weekday_arrival_delay,
    delay_streams.stream_carrier_ranking,
    delay_streams.stream_top_carriers_per_airport,
    delay_streams.stream_route_delay_with_history,
    delay_streams.stream_daily_airport_delay,
    delay_streams.stream_approx_delay_quantiles,
    leg_streams.stream_best_legs,
    leg_streams.stream_best_leg_changes,
    leg_streams.stream_trip_watch,
    ingest_streams.stream_flight_ingest,
    ingest_streams.stream_archive_ingest,
    ingest_streams.stream_distinct_legs,
    ingest_streams.stream_feed_health,
)


def _add_job_command(
    subparsers, name: str, job: Callable, summary: str | None = None, **bound_kwargs
) -> None:
    description = inspect.getdoc(job).replace("``", "")
    summary = summary or description.partition("\n")[0]
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(run=functools.partial(job, **bound_kwargs))
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if job is query and parameter.name == "name":
            parser.add_argument(
                "name",
                choices=sorted(named_queries()),
                metavar="name",
                help="one of: %(choices)s",
            )
        elif parameter.name not in bound_kwargs:
            _add_parameter(parser, parameter)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _PARAMETER_HELP.get(parameter.name, "")
    converter = _CONVERTERS.get(parameter.annotation, str)
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, type=converter, help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True, help=help_text)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=parameter.default,
            help=help_text,
        )
    else:
        parser.add_argument(
            flag,
            type=converter,
            default=parameter.default,
            help=f"{help_text} (default: %(default)s)",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Analytics on airline on-time records."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for job in _JOBS:
        _add_job_command(subparsers, job.__name__, job)
    for report in REPORTS:
        metric = f"mean {report.measure} by {', '.join(report.keys)}"
        _add_job_command(
            subparsers,
            report.name,
            delays.mean_delay_report,
            f"Report the {metric}.",
            report=report,
        )
        if "origin" in report.keys:
            stream = delay_streams.stream_mean_delay
            _add_job_command(
                subparsers,
                f"stream_{report.name}",
                stream,
                f"Keep the running {metric}.",
                report=report,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job to completion, then clean up its intermediate results."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    run = arguments.pop("run")
    spark = get_or_create_session(f"skyledger {arguments.pop('job')}")
    result = run(spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, str):
        print(result)
    clear_scratch(spark)
