"""Monthly carrier metrics: on-time performance, chronically delayed services and route changes.

A flight with a null arrival delay was cancelled or diverted. Mean delays exclude these flights, which favours
carriers that cancel instead of running late, so the metrics here count them against the carrier.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.functions.schedule import LATE_MINUTES, month_start
from skyledger.operators.cleaning import filter_complete_rows

SERVICE_KEY = ("carrier", "flight_num", "origin", "dest")
CARRIER_ROUTE_KEY = ("carrier", "origin", "dest")


def _group_by_month(flights: DataFrame, *keys: str) -> GroupedData:
    month = month_start("flight_date").alias("month_start")
    return filter_complete_rows(flights, [*keys, "flight_date"]).groupBy(*keys, month)


def carrier_on_time_performance(flights: DataFrame) -> DataFrame:
    """Count flights per carrier and month that were on time, were at least 15 minutes late, or did not arrive."""
    on_time_count = F.count_if(F.col("arr_delay") < LATE_MINUTES)
    return _group_by_month(flights, "carrier").agg(
        F.count("*").alias("flights"),
        on_time_count.alias("on_time"),
        F.count_if(F.col("arr_delay") >= LATE_MINUTES).alias("late"),
        F.count_if(F.isnull("arr_delay")).alias("not_arrived"),
        (on_time_count / F.count("*")).alias("on_time_share"),
    )


def service_reliability(
    flights: DataFrame, min_flights: int = 10, max_delay_minutes: float = 30
) -> DataFrame:
    """Count total and ``failed`` flights per service and month.

    A flight counts as failed if it was more than ``max_delay_minutes`` late or did not arrive. A service is
    chronically delayed in a month if it had at least ``min_flights`` flights and more than half failed.
    ``chronic_months`` is the length of the current streak of such months, or 0 if the month is not chronic.
    """
    failed_count = F.count_if(
        F.isnull("arr_delay") | (F.col("arr_delay") > max_delay_minutes)
    )
    monthly = _group_by_month(flights, *SERVICE_KEY).agg(
        F.count("*").alias("flights"), failed_count.alias("failed")
    )
    window = Window.partitionBy(*SERVICE_KEY).orderBy("month_start")
    is_chronic = (F.col("flights") >= min_flights) & (
        F.col("failed") * 2 > F.col("flights")
    )
    was_chronic = (
        F.lag(F.when(is_chronic, F.col("month_start")))
        .over(window)
        .eqNullSafe(F.add_months("month_start", -1))
    )
    streaks = monthly.withColumn(
        "run_start", F.when(~was_chronic, F.col("month_start"))
    )
    streak_length = (
        F.months_between("month_start", F.max("run_start").over(window)).cast("int") + 1
    )
    return streaks.select(
        *monthly.columns,
        F.when(is_chronic, streak_length).otherwise(0).alias("chronic_months")
    )


def route_service_changes(
    flights: DataFrame, min_regular_flights: int = 4
) -> DataFrame:
    """Return the months in which a carrier ``opened``, ``dropped`` or ``resumed`` a route.

    ``flights`` is the flight count in the first month of service, or in the last for a dropped route. Service that
    starts in the table's first month or ends in its last only reflects the data's date range and is not reported.

    A change is flagged ``regular`` if that count is at least ``min_regular_flights`` (one flight a week by default).
    The remaining rows are one-off flights, such as charters and diversions.
    """
    window = Window.partitionBy(*CARRIER_ROUTE_KEY).orderBy("month_start")
    month = F.col("month_start")
    first_month, last_month = (
        flights.agg(month_start(agg_fn("flight_date"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    monthly = _group_by_month(flights, *CARRIER_ROUTE_KEY).agg(
        F.count("*").alias("flights")
    )
    with_adjacent = monthly.withColumns(
        {"before": F.lag(month).over(window), "after": F.lead(month).over(window)}
    )

    def build_change(change_month: Column, change_type: Column) -> Column:
        return F.struct(change_month.alias("month_start"), change_type.alias("change"))

    prev_month = F.add_months(month, -1)
    next_month = F.add_months(month, 1)
    start_type = F.when(F.isnull("before") & (month > first_month), "opened").when(
        F.col("before") < prev_month, "resumed"
    )
    end_type = F.when(
        ~F.col("after").eqNullSafe(next_month) & (month < last_month), "dropped"
    )
    changes = F.inline(
        F.array(build_change(month, start_type), build_change(next_month, end_type))
    )
    is_regular = (F.col("flights") >= min_regular_flights).alias("regular")
    return with_adjacent.select(
        *CARRIER_ROUTE_KEY, changes, "flights", is_regular
    ).filter(F.col("change").isNotNull())
