"""Trip searches with relaxed constraints: any stopover, flexible dates, a later onward flight or more legs.

Popular trips are requested many times, so each search deduplicates the request keys first and joins the results back
to the requests at the end. ``legs`` is expected to be the output of ``best_legs``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.means import rounded_mean, round_mean
from skyledger.functions.schedule import AFTERNOON, MORNING
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.itineraries import (
    FIRST_LEG_KEY,
    GAP_DAYS,
    SECOND_LEG_KEY,
    TRIP_KEY,
    first_legs,
    get_required_leg_keys,
    second_legs,
    total_delay,
)
from skyledger.operators.legs import LEG_KEY, usable_legs
from skyledger.operators.ranking import top_k
from skyledger.operators.skew import skew_join
from skyledger.scratch import materialize

_JOURNEY_KEY = ("flight_date", "origin", "dest")
_AIRPORTS = ("origin", "stopover", "dest")

# These joins have a high fan-out, so each split takes far fewer input rows than the default.
_FAN_OUT_ROWS_PER_SPLIT = 100


def _distinct_request_keys(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_complete_rows(requests, keys).select(*keys).distinct()


def _join_results_to_requests(
    requests: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    return skew_join(
        requests.select("request_id", *keys),
        results,
        keys,
        how,
        spread_by=["request_id"],
    ).drop(*keys)


def _fan_out_join(
    df: DataFrame, options: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    return skew_join(
        df,
        options,
        keys,
        spread_by=[salt_column],
        rows_per_split=_FAN_OUT_ROWS_PER_SPLIT,
    )


def _find_connections(
    journeys: DataFrame, outbound: DataFrame, inbound: DataFrame
) -> DataFrame:
    """Find every ``via`` airport that connects a journey's origin to its dest, with the total delay.

    ``outbound`` and ``inbound`` each have one ``delay`` per ``flight_date``, ``airport`` and ``via``. Each journey is
    expanded from the endpoint with fewer options, then joined to the other endpoint. This bounds the fan-out by the
    smaller airport and avoids multiplying a hub's legs by all the journeys that start there.
    """
    join_keys = ["flight_date", "airport", "outward"]
    options = outbound.withColumn("outward", F.lit(True)).unionByName(
        inbound.withColumn("outward", F.lit(False))
    )
    out_degrees = outbound.groupBy("flight_date", F.col("airport").alias("origin")).agg(
        F.count("*").alias("ways_out")
    )
    in_degrees = inbound.groupBy("flight_date", F.col("airport").alias("dest")).agg(
        F.count("*").alias("ways_in")
    )

    def with_endpoint(df: DataFrame, is_origin: Column) -> DataFrame:
        airport = F.when(is_origin, F.col("origin")).otherwise(F.col("dest"))
        return df.withColumns({"outward": is_origin, "airport": airport})

    with_degrees = journeys.join(out_degrees, ["flight_date", "origin"]).join(
        in_degrees, ["flight_date", "dest"]
    )
    candidates = with_endpoint(
        with_degrees, F.col("ways_out") <= F.col("ways_in")
    ).join(options, join_keys)
    matched = with_endpoint(candidates, ~F.col("outward")).join(
        options.withColumnRenamed("delay", "rest"), [*join_keys, "via"]
    )
    return matched.select(
        *journeys.columns, "via", (F.col("delay") + F.col("rest")).alias("total_delay")
    )


def _prepare_nth_legs(
    legs: DataFrame, leg_num: int, gap_days: int, *, start: str, end: str
) -> DataFrame:
    """Select candidates for leg ``leg_num``, keyed by trip start date, with origin/dest renamed to ``start``/``end``."""
    return legs.filter(F.col("slot") == (MORNING if leg_num % 2 else AFTERNOON)).select(
        F.date_sub("flight_date", (leg_num - 1) * gap_days).alias("flight_date"),
        F.col("origin").alias(start),
        F.col("dest").alias(end),
        F.col("arr_delay").alias("delay"),
    )


def _two_leg_options(legs: DataFrame, journeys: DataFrame, gap_days: int) -> DataFrame:
    outbound = _prepare_nth_legs(legs, 1, gap_days, start="airport", end="via")
    inbound = _prepare_nth_legs(legs, 2, gap_days, start="via", end="airport")
    return _find_connections(journeys, outbound, inbound)


def best_stopover(
    legs: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return the number of possible ``stopovers`` per request and the one with the lowest total delay."""
    results = (
        _two_leg_options(legs, _distinct_request_keys(requests, _JOURNEY_KEY), gap_days)
        .groupBy(*_JOURNEY_KEY)
        .agg(
            F.count("*").alias("stopovers"),
            F.min(F.struct("total_delay", "via")).alias("best"),
        )
        .select(
            *_JOURNEY_KEY,
            "stopovers",
            F.col("best.via").alias("best_stopover"),
            "best.total_delay"
        )
    )
    return _join_results_to_requests(requests, results, _JOURNEY_KEY).fillna(
        {"stopovers": 0}
    )


def stopover_closure_impact(
    legs: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Measure the impact of closing each airport to connecting passengers.

    For each ``stopover``, return the number of ``requests`` for which it is the best option, how many of those have
    no alternative (``stranded``), and the mean extra delay of rerouting the rest to their second-best option.
    """
    journeys = (
        filter_complete_rows(requests, _JOURNEY_KEY)
        .groupBy(*_JOURNEY_KEY)
        .agg(F.count("*").alias("requests"))
    )
    order = ["total_delay", "via"]
    extra_delay = F.lead("total_delay").over(
        Window.partitionBy(*_JOURNEY_KEY).orderBy(*order)
    ) - F.col("total_delay")
    top_two = top_k(
        _two_leg_options(legs, journeys, gap_days), order, 2, within=_JOURNEY_KEY
    )
    rerouted_count = F.zeroifnull(
        F.sum(F.when(F.col("extra").isNotNull(), F.col("requests")))
    )
    return (
        top_two.withColumn("extra", extra_delay)
        .filter(F.col("rank") == 1)
        .groupBy(F.col("via").alias("stopover"))
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("requests") - rerouted_count).alias("stranded"),
            rounded_mean(
                F.sum(F.col("extra") * F.col("requests")), rerouted_count
            ).alias("avg_extra_delay"),
        )
    )


def _extend_by_one_leg(frontier: DataFrame, hops: DataFrame) -> DataFrame:
    """Advance ``frontier`` from ``via`` to ``next``, keeping the minimum ``delay`` per date and airport pair."""
    return materialize(
        _fan_out_join(
            frontier,
            hops.withColumnRenamed("delay", "next_delay"),
            ["flight_date", "via"],
            "airport",
        )
        .groupBy("flight_date", "airport", F.col("next").alias("via"))
        .agg(F.min(F.col("delay") + F.col("next_delay")).alias("delay")),
        "reached",
    )


def multi_leg_trips(
    legs: DataFrame, requests: DataFrame, max_legs: int = 4, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return each request's minimum total delay for every leg count from 2 to ``max_legs``.

    Legs alternate between slots, starting in the morning. Instead of enumerating paths, a bidirectional search expands
    half of the legs from the requested origins and half from the requested destinations, keeps only the minimum delay
    per day and airport reached, and joins the two frontiers. Neither search is deep enough to approach all-pairs size.
    """
    journeys = materialize(_distinct_request_keys(requests, _JOURNEY_KEY), "journeys")

    def filter_requested(options: DataFrame, end: str) -> DataFrame:
        endpoints = journeys.select(
            "flight_date", F.col(end).alias("airport")
        ).distinct()
        return options.join(endpoints, endpoints.columns, "left_semi")

    outbound = filter_requested(
        _prepare_nth_legs(legs, 1, gap_days, start="airport", end="via"), "origin"
    )
    results = None
    for leg_count in range(2, max_legs + 1):
        midpoint = (leg_count + 1) // 2
        if leg_count % 2:
            outbound = _extend_by_one_leg(
                outbound,
                _prepare_nth_legs(legs, midpoint, gap_days, start="via", end="next"),
            )
        inbound = filter_requested(
            _prepare_nth_legs(legs, leg_count, gap_days, start="via", end="airport"),
            "dest",
        )
        for leg_num in range(leg_count - 1, midpoint, -1):
            inbound = _extend_by_one_leg(
                inbound,
                _prepare_nth_legs(legs, leg_num, gap_days, start="next", end="via"),
            )
        trips = _find_connections(journeys, outbound, inbound).withColumn(
            "legs", F.lit(leg_count)
        )
        results = trips if results is None else results.unionByName(trips)
    min_delays = results.groupBy(*_JOURNEY_KEY, "legs").agg(
        F.min("total_delay").alias("total_delay")
    )
    return _join_results_to_requests(requests, min_delays, _JOURNEY_KEY, "inner")


def flexible_date_itineraries(
    legs: DataFrame, requests: DataFrame, slack_days: int = 3, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Find each request's lowest-delay start date within ``slack_days``, breaking ties by nearest, then earliest."""
    candidates = (
        _distinct_request_keys(requests, TRIP_KEY)
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(-slack_days), F.lit(slack_days)))
        )
        .withColumns(
            {
                "asked": F.col("flight_date"),
                "flight_date": F.date_add("flight_date", "shift"),
            }
        )
    )
    sort_key = F.struct(
        total_delay(),
        F.abs("shift").alias("distance"),
        F.col("flight_date").alias("best_date"),
    )
    results = (
        candidates.join(first_legs(legs), list(FIRST_LEG_KEY))
        .join(second_legs(legs, gap_days), list(SECOND_LEG_KEY))
        .groupBy(*_AIRPORTS, "asked")
        .agg(
            F.count("*").cast("int").alias("dates_possible"),
            F.min(sort_key).alias("best"),
        )
        .select(
            *_AIRPORTS,
            F.col("asked").alias("flight_date"),
            "dates_possible",
            "best.best_date",
            "best.total_delay"
        )
    )
    return _join_results_to_requests(requests, results, TRIP_KEY).fillna(
        {"dates_possible": 0}
    )


def next_available_itineraries(
    legs: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Match each request to the first onward flight at least ``gap_days`` later, with no limit on the layover.

    This is an as-of join: requested dates are unioned with the route's flight dates, sorted in descending order and
    filled with the last non-null flight. Each route contributes at most two rows per calendar day to the sort.
    """
    flight = F.struct(
        F.date_add("flight_date", gap_days).alias("second_date"), "leg2_arr_delay"
    )
    available_legs = second_legs(legs, gap_days).select(
        *SECOND_LEG_KEY, flight.alias("flight")
    )
    asof_window = (
        Window.partitionBy("stopover", "dest")
        .orderBy(F.desc("flight_date"), F.col("flight").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    onward_legs = (
        available_legs.unionByName(
            _distinct_request_keys(requests, SECOND_LEG_KEY), allowMissingColumns=True
        )
        .withColumn("next", F.last("flight", ignorenulls=True).over(asof_window))
        .filter(F.col("flight").isNull() & F.col("next").isNotNull())
        .select(*SECOND_LEG_KEY, "next.*")
    )
    results = (
        _distinct_request_keys(requests, TRIP_KEY)
        .join(first_legs(legs), list(FIRST_LEG_KEY))
        .join(onward_legs, list(SECOND_LEG_KEY))
        .select(*TRIP_KEY, "second_date", total_delay())
    )
    found = F.col("second_date").isNotNull().alias("found")
    return _join_results_to_requests(requests, results, TRIP_KEY).select(
        "request_id", found, "second_date", "total_delay"
    )


def trip_reliability(
    legs: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Compute the number of feasible days and the mean and maximum delay per requested (origin, stopover, dest)."""
    demand = (
        filter_complete_rows(requests, _AIRPORTS)
        .groupBy(*_AIRPORTS)
        .agg(F.count("*").alias("requests"))
    )
    trip_stats = (
        _fan_out_join(
            demand.select(*_AIRPORTS), first_legs(legs), ["origin", "stopover"], "dest"
        )
        .join(second_legs(legs, gap_days), list(SECOND_LEG_KEY))
        .select(*_AIRPORTS, total_delay())
        .groupBy(*_AIRPORTS)
        .agg(
            F.count("*").alias("days_possible"),
            round_mean(F.avg("total_delay")).alias("avg_total"),
            F.max("total_delay").alias("worst_total"),
        )
    )
    return demand.join(trip_stats, list(_AIRPORTS), "left").fillna({"days_possible": 0})


def unmet_trip_demand(
    flights: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Find routes and slots where requests fail for lack of a flight. ``flights`` need not be reduced to best legs.

    Required legs and flights are unioned and aggregated by key instead of joined, so both are partially aggregated
    before the shuffle.
    """
    required_legs = get_required_leg_keys(requests, gap_days).withColumn(
        "is_need", F.lit(True)
    )
    daily_demand = (
        required_legs.unionByName(
            usable_legs(flights).select(*LEG_KEY, F.lit(False).alias("is_need"))
        )
        .groupBy(*LEG_KEY)
        .agg(
            F.count_if("is_need").alias("needs"),
            F.bool_or(~F.col("is_need")).alias("flown"),
        )
    )
    return (
        daily_demand.groupBy("origin", "dest", "slot")
        .agg(
            F.sum("needs").alias("needed"),
            F.sum(F.when(~F.col("flown"), F.col("needs"))).alias("unmet"),
            F.count_if(~F.col("flown")).alias("unmet_dates"),
            F.bool_or("flown").alias("ever_flown"),
        )
        .filter(F.col("unmet") > 0)
    )
