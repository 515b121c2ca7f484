"""Delay trends, hourly profiles, percentiles and carrier peer comparisons.

Each analysis pre-aggregates before applying window functions, so windows contain days, hours or distinct delays rather
than individual flights. This avoids skew even when one hub accounts for a third of all flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.means import rounded_mean
from skyledger.functions.schedule import departure_hour, month_start
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.session import estimate_task_count

ROUTE_KEY = ("origin", "dest")

# Approximate in-memory size of one flight's route, date, carrier and delay.
_FLIGHT_BYTES = 100


def _aggregate_totals(flights: DataFrame, keys: list[str], measure: str) -> DataFrame:
    return (
        filter_complete_rows(flights, [*keys, measure])
        .groupBy(*keys)
        .agg(F.count("*").alias("flights"), F.sum(measure).alias("total"))
    )


def _weighted_mean_aggregates() -> list[Column]:
    return [
        F.sum("flights").alias("flights"),
        rounded_mean(F.sum("total"), F.sum("flights")).alias("avg_delay"),
    ]


def delay_rollup(flights: DataFrame) -> DataFrame:
    """Compute mean arrival delay over a cube of month, carrier and origin. A null key marks a subtotal."""
    keys = ["month_start", "carrier", "origin"]
    totals = _aggregate_totals(
        flights.withColumn("month_start", month_start("flight_date")), keys, "arr_delay"
    )
    return totals.cube(*keys).agg(*_weighted_mean_aggregates())


def rolling_route_delay(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute the rolling ``days``-day and cumulative mean arrival delay for each route and date with flights."""
    by_date = Window.partitionBy(*ROUTE_KEY).orderBy("day")
    rolling_window = by_date.rangeBetween(1 - days, 0)
    cumulative_window = by_date.rangeBetween(Window.unboundedPreceding, 0)
    daily = _aggregate_totals(
        flights, [*ROUTE_KEY, "flight_date"], "arr_delay"
    ).withColumn("day", F.unix_date("flight_date"))
    totals = daily.withColumns(
        {
            "recent_flights": F.sum("flights").over(rolling_window),
            "recent_total": F.sum("total").over(rolling_window),
            "all_flights": F.sum("flights").over(cumulative_window),
            "all_total": F.sum("total").over(cumulative_window),
        }
    )
    return totals.select(
        *ROUTE_KEY,
        "flight_date",
        F.col("recent_flights").alias(f"flights_{days}d"),
        rounded_mean("recent_total", "recent_flights").alias(f"avg_delay_{days}d"),
        rounded_mean("all_total", "all_flights").alias("avg_delay_to_date"),
    )


def departure_hour_profile(flights: DataFrame) -> DataFrame:
    """Compute mean departure delay per origin, weekday and hour, ranked in ascending order within each origin."""
    keys = ["origin", "day_of_week", "dep_hour"]
    hourly = _aggregate_totals(
        flights.withColumn("dep_hour", departure_hour(F.col("crs_dep_time"))),
        keys,
        "dep_delay",
    )
    rank_window = Window.partitionBy("origin").orderBy(
        "avg_delay", "day_of_week", "dep_hour"
    )
    means = hourly.select(
        *keys, "flights", rounded_mean("total", "flights").alias("avg_delay")
    )
    return means.withColumn("rank", F.row_number().over(rank_window))


def find_disruption_streaks(
    flights: DataFrame, threshold_minutes: float = 15
) -> DataFrame:
    """Find streaks of consecutive days on which an airport's mean departure delay is at least ``threshold_minutes``."""
    daily = _aggregate_totals(flights, ["origin", "flight_date"], "dep_delay")
    disrupted = daily.filter(F.col("total") / F.col("flights") >= threshold_minutes)
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the streak ID.
    streak_id = F.unix_date("flight_date") - F.row_number().over(
        Window.partitionBy("origin").orderBy("flight_date")
    )
    return (
        disrupted.withColumn("spell", streak_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            *_weighted_mean_aggregates(),
        )
        .drop("spell")
    )


def route_delay_percentiles(
    flights: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum of each route's arrival delays.

    Equal delays are counted rather than sorted. Ranks are then computed in two stages, across one-minute buckets and
    within each bucket, so even a route with many distinct values is never sorted in a single task.
    """
    # The bucket is never null. Coalescing marks it non-nullable, which stops Spark from adding a null filter to one
    # side of the join and scanning the flights twice.
    minute_bucket = F.coalesce(F.floor("arr_delay"), F.lit(0))
    delay_counts = (
        filter_complete_rows(flights, [*ROUTE_KEY, "arr_delay"])
        .groupBy(*ROUTE_KEY, "arr_delay")
        .count()
    )
    bucketed = delay_counts.withColumn("minute", minute_bucket)

    def reaches_percentile(position: Column, percent: int) -> Column:
        return position * 100 >= F.col("flights") * percent

    route_window = Window.partitionBy(*ROUTE_KEY)
    offset = F.col("before")
    count = F.col("count")
    target_buckets = (
        bucketed.groupBy(*ROUTE_KEY, "minute")
        .agg(F.sum(count).alias("count"), F.max("arr_delay").alias("max_delay"))
        .withColumn("before", F.sum(count).over(route_window.orderBy("minute")) - count)
        .withColumns(
            {
                "flights": F.sum(count).over(route_window),
                "max_delay": F.max("max_delay").over(route_window),
            }
        )
        .filter(
            F.lit(True).isin(
                [
                    reaches_percentile(offset + count, p)
                    & ~reaches_percentile(offset, p)
                    for p in percents
                ]
            )
        )
        .drop("count")
    )
    rank_in_bucket = F.sum(count).over(
        Window.partitionBy(*ROUTE_KEY, "minute").orderBy("arr_delay")
    )
    ranked = bucketed.join(target_buckets, [*ROUTE_KEY, "minute"]).withColumn(
        "position", offset + rank_in_bucket
    )
    percentiles = [
        F.min(
            F.when(reaches_percentile(F.col("position"), p), F.col("arr_delay"))
        ).alias(f"p{p}")
        for p in percents
    ]
    return ranked.groupBy(*ROUTE_KEY, "flights").agg(
        *percentiles, F.max("max_delay").alias("max_delay")
    )


def carrier_delay_against_peers(flights: DataFrame) -> DataFrame:
    """Compare each carrier's arrival delay with that of the other carriers on the same routes and dates.

    ``wins`` counts the carrier's flights with a lower delay than every peer flight. To avoid a self-join, peer totals
    are computed as the route and date totals minus the carrier's own. The input is counted eagerly, then shuffled once
    by route and date, with the partition count chosen to keep per-task memory constant regardless of table size.
    """
    market_key = [*ROUTE_KEY, "flight_date"]
    carrier_key = [*market_key, "carrier"]
    num_partitions = estimate_task_count(
        flights.sparkSession, flights.count() * _FLIGHT_BYTES
    )
    partitioned = filter_complete_rows(
        flights, [*carrier_key, "arr_delay"]
    ).repartition(num_partitions, *market_key)
    delay_counts = partitioned.groupBy(*carrier_key, "arr_delay").count()

    by_carrier = Window.partitionBy(*carrier_key)
    by_market = Window.partitionBy(*market_key)
    count = F.sum("count")
    total = F.sum(F.col("arr_delay") * F.col("count"))
    peer_mean = F.try_divide(
        total.over(by_market) - F.col("own_total"),
        count.over(by_market) - F.col("own_flights"),
    )
    # Only the carrier with the minimum delay can have flights below the other carriers' minimum.
    runner_up_delay = F.min(
        F.when(F.col("carrier") != F.col("leader"), F.col("arr_delay"))
    ).over(by_market)
    peer_stats = (
        delay_counts.withColumns(
            {"own_flights": count.over(by_carrier), "own_total": total.over(by_carrier)}
        )
        .withColumns(
            {
                "rival_mean": peer_mean,
                "leader": F.min_by("carrier", "arr_delay").over(by_market),
            }
        )
        .filter(F.col("rival_mean").isNotNull())
        .withColumn("runner_up", runner_up_delay)
    )

    def weighted_mean(col_name: str) -> Column:
        return F.sum(F.col(col_name) * F.col("count")) / F.sum("count")

    return peer_stats.groupBy("carrier").agg(
        count.alias("flights"),
        weighted_mean("arr_delay").alias("own_delay"),
        weighted_mean("rival_mean").alias("peer_delay"),
        F.sum(
            F.when(F.col("arr_delay") < F.col("runner_up"), F.col("count")).otherwise(0)
        ).alias("wins"),
    )
