"""Mean delays by carrier, weekday, airport and route. Early flights count as negative delays."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.means import rounded_mean, round_mean
from skyledger.functions.schedule import WEEKDAYS, weekday_name
from skyledger.operators.cleaning import filter_complete_rows, is_complete
from skyledger.operators.ranking import rank_all, top_k


@dataclass(frozen=True)
class MeanDelay:
    """A report of the mean ``measure`` grouped by ``keys``, over all flights where these fields are non-null."""

    name: str
    keys: tuple[str, ...]
    measure: str

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.keys, self.measure)


CARRIER_ARRIVAL = MeanDelay("carrier_arrival_delay", ("carrier",), "arr_delay")
WEEKDAY_ARRIVAL = MeanDelay("weekday_arrival_delay", ("day_of_week",), "arr_delay")
ORIGIN_CARRIER_DEPARTURE = MeanDelay(
    "origin_carrier_departure_delay", ("origin", "carrier"), "dep_delay"
)
ROUTE_DEPARTURE = MeanDelay("route_departure_delay", ("origin", "dest"), "dep_delay")
ROUTE_ARRIVAL = MeanDelay("route_arrival_delay", ("origin", "dest"), "arr_delay")
ROUTE_CARRIER_ARRIVAL = MeanDelay(
    "route_carrier_arrival_delay", ("origin", "dest", "carrier"), "arr_delay"
)

REPORTS = (
    CARRIER_ARRIVAL,
    WEEKDAY_ARRIVAL,
    ORIGIN_CARRIER_DEPARTURE,
    ROUTE_DEPARTURE,
    ROUTE_ARRIVAL,
    ROUTE_CARRIER_ARRIVAL,
)


def get_required_fields(*reports: MeanDelay) -> list[str]:
    """Return the distinct fields required by ``reports``."""
    return list(dict.fromkeys(field for report in reports for field in report.fields))


def mean_delay(flights: DataFrame, report: MeanDelay) -> DataFrame:
    """Compute ``flights`` and ``avg_delay`` grouped by the report's keys. Supports batch and streaming input."""
    return (
        filter_complete_rows(flights, report.fields)
        .groupBy(*report.keys)
        .agg(
            F.count("*").alias("flights"),
            round_mean(F.avg(report.measure)).alias("avg_delay"),
        )
    )


def delay_totals(flights: DataFrame, *reports: MeanDelay) -> DataFrame:
    """Pre-aggregate counts and sums by all keys of ``reports``, including null keys.

    Every report and its rejected row count can be derived from this small table, so the input is scanned only once.
    """
    keys = dict.fromkeys(key for report in reports for key in report.keys)
    aggregates = [F.count("*").alias("rows")]
    for measure in dict.fromkeys(report.measure for report in reports):
        aggregates += [
            F.count(measure).alias(f"{measure}_count"),
            F.sum(measure).alias(f"{measure}_total"),
        ]
    return flights.groupBy(*keys).agg(*aggregates)


def mean_from_totals(totals: DataFrame, report: MeanDelay) -> DataFrame:
    """Compute the same result as ``mean_delay`` from the output of ``delay_totals``."""
    count_col = f"{report.measure}_count"
    total_col = f"{report.measure}_total"
    return (
        filter_complete_rows(totals, [*report.keys, total_col])
        .groupBy(*report.keys)
        .agg(
            F.sum(count_col).alias("flights"),
            rounded_mean(F.sum(total_col), F.sum(count_col)).alias("avg_delay"),
        )
    )


def rejected_count_from_totals(report: MeanDelay) -> Column:
    """Return an aggregate expression over ``delay_totals`` that counts the rows rejected by ``report``."""
    valid_count = F.when(
        is_complete(report.keys), F.col(f"{report.measure}_count")
    ).otherwise(0)
    return F.zeroifnull(F.sum(F.col("rows") - valid_count))


def rejected_row_counts(flights: DataFrame) -> DataFrame:
    """Count the rows missing a required field for each of the six reports, as ``query`` and ``rejected`` columns."""
    counts = flights.agg(
        *(
            F.count_if(~is_complete(report.fields)).alias(report.name)
            for report in REPORTS
        )
    )
    return counts.unpivot([], counts.columns, "query", "rejected")


def top_k_by_punctuality(means: DataFrame, report: MeanDelay, k: int = 10) -> DataFrame:
    """Rank the report's last key within its other keys by rounded mean, then by code, and keep the top ``k``."""
    *group_keys, ranked_key = report.keys
    return top_k(means, ["avg_delay", ranked_key], k, group_keys).select(
        *report.keys, "rank", "flights", "avg_delay"
    )


def rank_carriers(means: DataFrame) -> DataFrame:
    """Rank all carriers by rounded mean, then by code."""
    return rank_all(means, ["avg_delay", "carrier"]).select(
        "carrier", "rank", "flights", "avg_delay"
    )


def with_weekday_names(means: DataFrame) -> DataFrame:
    """Add the ``weekday`` name after ``day_of_week``."""
    other_cols = means.drop("day_of_week").columns
    return means.select(
        "day_of_week", weekday_name(F.col("day_of_week")).alias("weekday"), *other_cols
    )


def weekday_board(means: DataFrame) -> DataFrame:
    """Return all seven weekdays with uppercase names, defaulting the mean to 0.0 for days with no data yet.

    Uses a union because a join may skip reading a streaming partition, leaving its state uncommitted.
    """
    days = means.sparkSession.range(1, len(WEEKDAYS) + 1, numPartitions=1)
    week = days.select(F.col("id").cast("int").alias("day_of_week")).unionByName(
        means, allowMissingColumns=True
    )
    week = with_weekday_names(
        week.groupBy("day_of_week").agg(
            F.zeroifnull(F.max("avg_delay")).alias("avg_delay")
        )
    )
    return week.withColumn("weekday", F.upper("weekday"))
