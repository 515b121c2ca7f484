"""Approximate aggregations using sketches whose size is independent of the number of flights."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.schedule import month_start
from skyledger.operators.cleaning import filter_complete_rows

_SERVICE_KEY = ("carrier", "flight_num", "dest")

# 2**14 registers give a standard error of 0.8% in at most 16 kB; estimates are near-exact at low cardinality.
_HLL_BITS = 14


def delay_quantiles(
    flights: DataFrame,
    key: str,
    measure: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count and approximate percentiles of ``measure`` per ``key``, in batch or streaming.

    ``rank_error`` is a worst-case bound that holds for any input order, not an average.
    """
    estimates = F.percentile_approx(
        measure, [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        filter_complete_rows(flights, [key, measure])
        .groupBy(key)
        .agg(F.count("*").alias("flights"), estimates.alias("estimates"))
        .select(
            key,
            "flights",
            *(
                F.get("estimates", i).alias(f"p{pct}")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def build_service_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the services (carrier, flight number, dest) per origin and month."""
    return (
        filter_complete_rows(flights, ["flight_date", "origin", *_SERVICE_KEY])
        .groupBy("origin", month_start("flight_date").alias("month_start"))
        .agg(F.hll_sketch_agg(F.xxhash64(*_SERVICE_KEY), _HLL_BITS).alias("sketch"))
    )


def estimate_services_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct services per origin."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("origin").orderBy("month_start")
    )
    return sketches.select(
        "origin",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("services"),
        F.hll_sketch_estimate(cumulative_sketch).alias("services_to_date"),
    )


def estimate_services_between(
    sketches: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Estimate distinct services per origin over an inclusive month range. Each bound can be any day of its month."""
    return (
        sketches.filter(
            F.col("month_start").between(first_month.replace(day=1), last_month)
        )
        .groupBy("origin")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("services"))
    )


def count_frequent_routes(
    routes: DataFrame, summary: DataFrame | None, num_counters: int
) -> DataFrame:
    """Merge ``routes`` into a Misra-Gries summary of at most ``num_counters`` rows, and return the new summary.

    If the summary is full after adding the new exact counts, the smallest retained count is subtracted from every
    counter (Agarwal et al., "Mergeable Summaries", 2012). A route's true count is then between ``counted`` and
    ``counted + shortfall``, where ``shortfall`` is at most ``messages / num_counters``. The ``shortfall`` and
    ``messages`` totals are repeated on every row.
    """
    counts = (
        filter_complete_rows(routes, ["origin", "dest"])
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("counted"))
    )
    message_count = counts.agg(F.zeroifnull(F.sum("counted"))).scalar()
    shortfall = F.lit(0)
    if summary is not None:
        message_count += summary.agg(F.zeroifnull(F.max("messages"))).scalar()
        shortfall = summary.agg(F.zeroifnull(F.max("shortfall"))).scalar()
        counts = counts.unionByName(summary.select(*counts.columns))
        counts = counts.groupBy("origin", "dest").agg(F.sum("counted").alias("counted"))
    top_counts = counts.orderBy(F.desc("counted"), "origin", "dest").limit(num_counters)
    window = Window.partitionBy()
    decrement = F.when(
        F.count("*").over(window) == num_counters, F.min("counted").over(window)
    ).otherwise(0)
    return top_counts.withColumn("cut", decrement).select(
        "origin",
        "dest",
        (F.col("counted") - F.col("cut")).alias("counted"),
        (shortfall + F.col("cut")).alias("shortfall"),
        message_count.alias("messages"),
    )


def frequent_routes(summary: DataFrame, min_share: float) -> DataFrame:
    """Return routes that may reach ``min_share`` of all messages. ``flights`` is the midpoint of the count bounds."""
    return summary.filter(
        F.col("counted") + F.col("shortfall") >= F.col("messages") * min_share - 1e-6
    ).select(
        "origin",
        "dest",
        (F.col("counted") + F.floor(F.col("shortfall") / 2)).alias("flights"),
    )
