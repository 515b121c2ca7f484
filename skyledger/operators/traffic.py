"""Airport traffic metrics and rankings. An airport's traffic is its departures plus its arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.means import rounded_mean
from skyledger.functions.schedule import month_start
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.ranking import Order, rank_all, top_k


def traffic_rank_order() -> Order:
    """Return the sort order for all airport rankings: flight count descending, then airport code ascending."""
    return [F.desc("flights"), "airport"]


def explode_airports(flights: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode each flight into an ``airport`` row per non-null endpoint, even if the other endpoint is null."""
    endpoints = flights.select(
        *extra_columns, F.explode(F.array("origin", "dest")).alias("airport")
    )
    return endpoints.filter(F.col("airport").isNotNull())


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per ``airport``, in batch or streaming."""
    return (
        explode_airports(flights).groupBy("airport").agg(F.count("*").alias("flights"))
    )


def airport_popularity(flights: DataFrame) -> DataFrame:
    """Rank all airports by traffic, breaking ties by ascending airport code."""
    return rank_all(airport_traffic(flights), traffic_rank_order()).select(
        "rank", "airport", "flights"
    )


def get_busiest_airports(traffic: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` airports from an ``airport_traffic`` result. Ties at the cutoff do not add rows."""
    return top_k(traffic, traffic_rank_order(), k).select("rank", "airport", "flights")


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest airports with their ranks."""
    return get_busiest_airports(airport_traffic(flights), k)


def monthly_airport_ranks(flights: DataFrame) -> DataFrame:
    """Return each airport's monthly traffic and rank, plus the previous calendar month's (null if no flights)."""
    endpoints = explode_airports(
        filter_complete_rows(flights, ["flight_date"]),
        month_start("flight_date").alias("month_start"),
    )
    monthly = endpoints.groupBy("month_start", "airport").agg(
        F.count("*").alias("flights")
    )
    window = Window.partitionBy("airport").orderBy("month_start")
    has_prev_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return rank_all(monthly, traffic_rank_order(), within=["month_start"]).withColumns(
        {
            f"previous_{name}": F.when(has_prev_month, F.lag(name).over(window))
            for name in ("flights", "rank")
        }
    )


def airport_scorecard(flights: DataFrame) -> DataFrame:
    """Compute traffic, distinct destination and carrier counts, and mean delays per airport.

    Flights are scanned once and pre-aggregated by route and carrier, so the distinct counts only shuffle the
    aggregated rows.
    """
    route_carrier_stats = flights.groupBy("origin", "dest", "carrier").agg(
        F.count("*").alias("flights"),
        F.sum("dep_delay").alias("dep_total"),
        F.count("dep_delay").alias("dep_count"),
        F.sum("arr_delay").alias("arr_total"),
        F.count("arr_delay").alias("arr_count"),
    )

    def when_outbound(column: str) -> Column:
        return F.when(F.col("end") == 0, F.col(column))

    def when_inbound(column: str) -> Column:
        return F.when(F.col("end") == 1, F.col(column))

    return (
        route_carrier_stats.select(
            "*", F.posexplode(F.array("origin", "dest")).alias("end", "airport")
        )
        .filter(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            F.zeroifnull(F.sum(when_outbound("flights"))).alias("departures"),
            F.zeroifnull(F.sum(when_inbound("flights"))).alias("arrivals"),
            F.count_distinct(when_outbound("dest")).alias("destinations"),
            F.count_distinct(when_outbound("carrier")).alias("carriers"),
            rounded_mean(
                F.sum(when_outbound("dep_total")), F.sum(when_outbound("dep_count"))
            ).alias("avg_dep_delay"),
            rounded_mean(
                F.sum(when_inbound("arr_total")), F.sum(when_inbound("arr_count"))
            ).alias("avg_arr_delay"),
        )
    )
