"""Two-leg trips that depart the origin by noon and the stopover after noon ``gap_days`` calendar days later.

The two legs are independent, so choosing the best flight for each gives the best trip. All functions expect ``legs``
in the format returned by ``best_legs``, with one row per slot, date and route.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.formatting import clock_text, shortest_decimal
from skyledger.functions.means import rounded_mean
from skyledger.functions.schedule import AFTERNOON, MORNING
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.legs import FLIGHT_DETAILS, LEG_KEY
from skyledger.operators.skew import skew_join, lazy_hot_keys

GAP_DAYS = 2

TRIP_KEY = ("origin", "stopover", "dest", "flight_date")
FIRST_LEG_KEY = ("flight_date", "origin", "stopover")
SECOND_LEG_KEY = ("flight_date", "stopover", "dest")
LEG_DETAILS = tuple(
    f"leg{number}_{name}" for number in (1, 2) for name in FLIGHT_DETAILS
)
BRIEF_ANSWER_COLUMNS = (
    "request_id",
    "found",
    "total_delay",
    "leg1_carrier",
    "leg1_flight_num",
    "leg2_carrier",
    "leg2_flight_num",
)

# Each first leg into a hub joins to every outbound leg, so splits are much smaller than usual to offset the fan-out.
_FIRST_LEGS_PER_SPLIT = 50

# Text templates for the itinerary report.
_NO_TRIP_MESSAGE = "No results"
_TRIP_REPORT_TEMPLATE = (
    "%s->%s->%s,%s\nTotal arrival delay: %s\nFirst leg:\n%s\nSecond leg:\n%s"
)
_LEG_REPORT_TEMPLATE = "  Origin: %s\n  Destination: %s\n  Airline/Flight No: %s %s\n  Sched Depart: %s %s\n  Arrival Delay: %s"


def first_legs(legs: DataFrame) -> DataFrame:
    """Return the morning legs with columns renamed to the trip schema."""
    return legs.filter(F.col("slot") == MORNING).select(
        "flight_date",
        "origin",
        F.col("dest").alias("stopover"),
        *(F.col(name).alias(f"leg1_{name}") for name in FLIGHT_DETAILS),
    )


def second_legs(legs: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Return the afternoon legs with columns renamed to the trip schema. ``flight_date`` is the trip's start date."""
    return legs.filter(F.col("slot") == AFTERNOON).select(
        F.date_sub("flight_date", gap_days).alias("flight_date"),
        F.col("origin").alias("stopover"),
        "dest",
        *(F.col(name).alias(f"leg2_{name}") for name in FLIGHT_DETAILS),
    )


def _get_legs_with_join_keys(
    legs: DataFrame, gap_days: int
) -> list[tuple[DataFrame, tuple[str, ...]]]:
    """Return the first and second legs, each paired with the key used to join it to requests."""
    return [
        (first_legs(legs), FIRST_LEG_KEY),
        (second_legs(legs, gap_days), SECOND_LEG_KEY),
    ]


def total_delay() -> Column:
    """Return the unrounded sum of both legs' arrival delays."""
    return (F.col("leg1_arr_delay") + F.col("leg2_arr_delay")).alias("total_delay")


def two_leg_itineraries(legs: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Enumerate all two-leg trips, including round trips.

    The result is the Cartesian product of inbound and outbound legs per stopover and day, so hot keys are salted.
    Use ``find_itineraries`` or ``stopover_trip_summary`` to query trips without enumerating them.
    """
    inbound = first_legs(legs)
    outbound = second_legs(legs, gap_days)
    join_key = ["flight_date", "stopover"]
    trips = skew_join(
        inbound,
        outbound,
        join_key,
        spread_by=["origin"],
        rows_per_split=_FIRST_LEGS_PER_SPLIT,
        pairwise=True,
    )
    return trips.select(
        *TRIP_KEY,
        F.date_add("flight_date", gap_days).alias("second_date"),
        total_delay(),
        *LEG_DETAILS,
    )


def find_itineraries(
    legs: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return one row per request. If a leg is missing, ``found`` is false and the total and leg columns are null."""
    results = requests.select("request_id", *TRIP_KEY)
    hot_keys = lazy_hot_keys(requests, FIRST_LEG_KEY, SECOND_LEG_KEY)
    for leg, join_key in _get_legs_with_join_keys(legs, gap_days):
        results = skew_join(
            results, leg, join_key, "left", spread_by=["request_id"], counted=hot_keys
        )
    found = F.col("leg1_arr_delay").isNotNull() & F.col("leg2_arr_delay").isNotNull()
    return results.select(
        "request_id",
        *TRIP_KEY,
        F.date_add("flight_date", gap_days).alias("second_date"),
        found.alias("found"),
        total_delay(),
        *(F.when(found, F.col(name)).alias(name) for name in LEG_DETAILS),
    )


def get_required_leg_keys(requests: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Return the date, route and slot of both legs for every request with no nulls in its trip key."""

    def build_leg_key(date: Column, origin: str, dest: str, slot: str) -> Column:
        values = (date, F.col(origin), F.col(dest), F.lit(slot))
        return F.struct(*(value.alias(name) for value, name in zip(values, LEG_KEY)))

    first_key = build_leg_key(F.col("flight_date"), "origin", "stopover", MORNING)
    second_key = build_leg_key(
        F.date_add("flight_date", gap_days), "stopover", "dest", AFTERNOON
    )
    return filter_complete_rows(requests, TRIP_KEY).select(
        F.inline(F.array(first_key, second_key))
    )


def find_requests_using_legs(
    requests: DataFrame, legs: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return the distinct requests whose first or second leg is in ``legs``."""
    first_leg_matches, second_leg_matches = (
        skew_join(requests, leg.select(*join_key), join_key, spread_by=["request_id"])
        for leg, join_key in _get_legs_with_join_keys(legs, gap_days)
    )
    return first_leg_matches.unionByName(second_leg_matches).distinct()


def itinerary_report(trips: DataFrame) -> DataFrame:
    """Add a human-readable ``report`` column to the output of ``find_itineraries`` or ``two_leg_itineraries``."""

    def format_leg(prefix: str, origin: str, dest: str, date: str) -> Column:
        return F.format_string(
            _LEG_REPORT_TEMPLATE,
            origin,
            dest,
            f"{prefix}_carrier",
            f"{prefix}_flight_num",
            clock_text(F.col(f"{prefix}_crs_dep_time")),
            F.col(date).cast("string"),
            shortest_decimal(F.col(f"{prefix}_arr_delay")),
        )

    report = F.format_string(
        _TRIP_REPORT_TEMPLATE,
        "origin",
        "stopover",
        "dest",
        F.col("flight_date").cast("string"),
        shortest_decimal(F.col("total_delay")),
        format_leg("leg1", "origin", "stopover", "flight_date"),
        format_leg("leg2", "stopover", "dest", "second_date"),
    )
    return trips.withColumn(
        "report",
        F.when(F.col("total_delay").isNotNull(), report).otherwise(_NO_TRIP_MESSAGE),
    )


def stopover_trip_summary(legs: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Compute trip counts and delay statistics per stopover and day without enumerating the trips.

    The statistics are derived from each side's counts, sums and minima. A trip is on time if its first leg's delay is
    at most the negated delay of its second leg. Legs are counted by those values, and a cumulative sum of the counts
    gives the number of first legs that form an on-time trip with each second leg.
    """
    group_keys = ["stopover", "flight_date"]
    is_first_leg = F.col("slot") == MORNING
    histogram = legs.groupBy(
        F.when(is_first_leg, F.col("dest"))
        .otherwise(F.col("origin"))
        .alias("stopover"),
        F.date_sub("flight_date", F.when(is_first_leg, 0).otherwise(gap_days)).alias(
            "flight_date"
        ),
        F.when(is_first_leg, F.col("arr_delay"))
        .otherwise(-F.col("arr_delay"))
        .alias("minutes"),
    ).agg(
        F.count_if(is_first_leg).alias("losing"),
        F.count_if(~is_first_leg).alias("gaining"),
    )

    minutes = F.col("minutes")
    leg1_count = F.col("losing")
    leg2_count = F.col("gaining")
    trip_count = F.sum(leg1_count) * F.sum(leg2_count)
    delay_sum = F.sum(leg1_count * minutes) * F.sum(leg2_count) - F.sum(
        leg2_count * minutes
    ) * F.sum(leg1_count)
    return (
        histogram.withColumn(
            "partners",
            F.sum(leg1_count).over(Window.partitionBy(*group_keys).orderBy(minutes)),
        )
        .groupBy(*group_keys)
        .agg(
            trip_count.alias("trips"),
            F.sum(leg2_count * F.col("partners")).alias("on_time_trips"),
            (
                F.min(F.when(leg1_count > 0, minutes))
                - F.max(F.when(leg2_count > 0, minutes))
            ).alias("best_total"),
            rounded_mean(delay_sum, trip_count).alias("avg_total"),
        )
        .filter(F.col("trips") > 0)
    )
