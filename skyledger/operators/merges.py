"""Rules for incrementally merging deliveries into stored tables.

Each rule is an aggregate that can be reapplied to its own output. It first reduces a delivery to one row per key, then
merges that row with the stored one. Sums and counts are stored alongside rounded values, so merging deliveries
incrementally gives the same result as a full recompute.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.means import rounded_mean
from skyledger.functions.schedule import month_start
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.delays import ROUTE_CARRIER_ARRIVAL
from skyledger.operators.legs import LEG_KEY, LEG_RANKING_COLUMNS, usable_legs

FLIGHT_KEY = ("flight_date", "crs_dep_time", "carrier", "flight_num", "origin", "dest")


@dataclass(frozen=True)
class MergeRule:
    """A keyed merge: ``prepare`` adds the stored table's columns, and ``merged`` aggregates the rows into a struct."""

    keys: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    merged: Callable[[], Column]

    def fold(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate prepared or stored rows to one row per combination of ``keys`` and ``extra_keys``."""
        return (
            df.groupBy(*self.keys, *extra_keys)
            .agg(self.merged().alias("merged"))
            .select(*self.keys, *extra_keys, "merged.*")
        )


def _prepare_delay_totals(flights: DataFrame) -> DataFrame:
    totals = {
        "flights": F.lit(1),
        "total_delay": F.col("arr_delay"),
        "last_delivery": month_start("loaded_on"),
    }
    return filter_complete_rows(flights, ROUTE_CARRIER_ARRIVAL.fields).withColumns(
        totals
    )


def _merge_delay_totals() -> Column:
    flight_count = F.sum("flights")
    total_delay = F.sum("total_delay")
    return F.struct(
        flight_count.alias("flights"),
        total_delay.alias("total_delay"),
        rounded_mean(total_delay, flight_count).alias("avg_delay"),
        F.max("last_delivery").alias("last_delivery"),
    )


def _best_leg() -> Column:
    return F.min(F.struct(*LEG_RANKING_COLUMNS, "delivery"))


def _prepare_flight_versions(flights: DataFrame) -> DataFrame:
    return filter_complete_rows(flights, FLIGHT_KEY).withColumn("versions", F.lit(1))


def _latest_version() -> Column:
    """Select the latest version by load date, then highest flight ID. Its delays are kept even if they are null."""
    fields = ("loaded_on", "flight_id", "dep_delay", "arr_delay")
    latest = F.max(F.struct(*fields))
    return F.struct(
        *(latest[name].alias(name) for name in fields),
        F.sum("versions").alias("versions")
    )


ROUTE_DELAY = MergeRule(
    ROUTE_CARRIER_ARRIVAL.keys, _prepare_delay_totals, _merge_delay_totals
)
BEST_LEGS = MergeRule(LEG_KEY, usable_legs, _best_leg)
FLIGHT_CORRECTIONS = MergeRule(FLIGHT_KEY, _prepare_flight_versions, _latest_version)
