"""Mean-delay reports computed from the nine-field extract.

Each report's folder contains a Parquet ``table``, a ``keys<TAB>avg_delay`` text ``report`` sorted by key, and a
``summary.json`` with the number of lines missing a required field.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.functions.formatting import shortest_decimal
from skyledger.operators import delays
from skyledger.operators.delays import REPORTS, MeanDelay
from skyledger.schema import WIDE_LAYOUT
from skyledger.scratch import materialize_with_metrics, observe
from skyledger.session import run_concurrently
from skyledger.sinks.files import write_summary
from skyledger.sinks.tables import mirror_rows, write_result_table
from skyledger.sinks.text import write_keyed_text
from skyledger.sources.lines import read_flights


def _compute_delay_totals(
    spark: SparkSession, lines: str, *reports: MeanDelay
) -> DataFrame:
    return delays.delay_totals(
        read_flights(spark, lines, WIDE_LAYOUT, delays.get_required_fields(*reports)),
        *reports
    )


def _get_label_columns(report: MeanDelay) -> list[str]:
    return ["weekday" if key == "day_of_week" else key for key in report.keys]


def _write_report(totals: DataFrame, report: MeanDelay, output: str) -> DataFrame:
    means = delays.mean_from_totals(totals, report)
    if "day_of_week" in report.keys:
        means = delays.with_weekday_names(means)
    stored = write_result_table(means, storage.join(output, "table"))
    value = shortest_decimal(F.col("avg_delay"))
    write_keyed_text(
        stored,
        storage.join(output, "report"),
        _get_label_columns(report),
        value,
        order=report.keys,
    )
    return stored


def mean_delay_report(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    report: MeanDelay,
    mirror: str | None = None
) -> DataFrame:
    """Compute one mean-delay report, and optionally copy its rows to the keyed store ``mirror``."""
    totals, observation = observe(
        _compute_delay_totals(spark, lines, report),
        dropped_lines=delays.rejected_count_from_totals(report),
    )
    means = _write_report(totals, report, output).drop("flights")
    write_summary(spark, output, **observation.get)
    if mirror:
        mirror_rows(means, mirror)
    return means


def delay_tables_refresh(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Refresh all six mean-delay reports, each under ``<output>/<name>``, from a single scan of the extract."""
    metrics = {
        report.name: delays.rejected_count_from_totals(report) for report in REPORTS
    }
    totals, dropped_counts = materialize_with_metrics(
        _compute_delay_totals(spark, lines, *REPORTS), "totals", **metrics
    )

    def refresh(report: MeanDelay) -> DataFrame:
        folder = storage.join(output, report.name)
        stored = _write_report(totals, report, folder)
        write_summary(spark, folder, dropped_lines=dropped_counts[report.name])
        group_key = F.concat_ws(",", *_get_label_columns(report))
        return stored.select(
            F.lit(report.name).alias("report"),
            group_key.alias("group_key"),
            "flights",
            "avg_delay",
        )

    reports = run_concurrently(
        spark, *(functools.partial(refresh, report) for report in REPORTS)
    )
    return functools.reduce(DataFrame.unionByName, reports)
