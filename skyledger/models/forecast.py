"""Daily traffic forecasts per airport.

Timetables repeat weekly and change slowly, so the forecast for an airport and weekday is an exponentially weighted
mean of that weekday's past traffic, counting days without flights as 0. The decay factor is tuned by holding out the
most recent weeks and forecasting them from the earlier history.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.traffic import explode_airports

# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 0.99)


def daily_traffic(flights: DataFrame) -> DataFrame:
    """Count departures plus arrivals per airport and day as ``traffic``."""
    movements = explode_airports(
        filter_complete_rows(flights, ["flight_date"]), "flight_date"
    )
    return movements.groupBy("airport", "flight_date").agg(
        F.count("*").alias("traffic")
    )


def _with_relative_week(daily: DataFrame, start: datetime.date) -> DataFrame:
    """Add ``age`` in weeks (0 for the week before ``start``) and ``weekday`` (0 for the weekday of ``start``)."""
    offset = F.datediff("flight_date", F.lit(start))
    return daily.withColumns(
        {"age": -1 - F.floor(offset / 7), "weekday": F.pmod(offset, F.lit(7))}
    )


def _weekly_rates(history: DataFrame, decay: Column, *extra_aggs: Column) -> DataFrame:
    """Compute ``rates``, the seven weekday forecasts, per airport and ``decay``. Drop airports with no history."""
    weighted = F.when(F.col("age") >= 0, F.col("traffic") * F.pow("decay", "age"))
    # Geometric sum of the weights of all weeks since the airport's first flight, including weeks with no traffic.
    total_weight = (1 - F.pow("decay", F.max("age") + 1)) / (1 - F.col("decay"))
    rates = F.array(
        *(F.try_divide(total, total_weight) for total in _sum_by_weekday(weighted))
    )
    return (
        history.withColumn("decay", decay)
        .groupBy("airport", "decay")
        .agg(
            rates.alias("rates"), (F.max("age") >= 0).alias("has_history"), *extra_aggs
        )
        .filter("has_history")
    )


def _sum_by_weekday(value: Column) -> list[Column]:
    return [
        F.zeroifnull(F.sum(F.when(F.col("weekday") == weekday, value)))
        for weekday in range(7)
    ]


def fit_decay(daily: DataFrame, start: datetime.date, weeks: int = 4) -> float:
    """Return the decay that best forecasts the ``weeks`` before ``start``, or the largest if history is too short."""
    history = _with_relative_week(
        daily.filter(F.col("flight_date") < start),
        start - datetime.timedelta(weeks=weeks),
    )
    held_out = F.array(
        _sum_by_weekday(F.when(F.col("age") < 0, F.col("traffic") / weeks))
    ).alias("held_out")
    # Squared error against each weekday's held-out mean differs from the per-day error only by a constant.
    error = F.sum(
        sum(
            F.pow(F.col("rates")[weekday] - F.col("held_out")[weekday], 2)
            for weekday in range(7)
        )
    )
    trials = (
        _weekly_rates(history, F.explode(F.lit(list(DECAYS))), held_out)
        .groupBy("decay")
        .agg(error)
        .collect()
    )
    return min(trials, key=lambda trial: (trial[1], -trial[0]), default=[max(DECAYS)])[
        0
    ]


def forecast_traffic(
    daily: DataFrame, start: datetime.date, decay: float, weeks: int = 4
) -> DataFrame:
    """Return a ``forecast`` per airport and day from ``start``, with a naive ``baseline`` that repeats the last week.

    Only days before ``start`` are used.
    """
    history = _with_relative_week(daily.filter(F.col("flight_date") < start), start)
    last_week = F.array(
        _sum_by_weekday(F.when(F.col("age") == 0, F.col("traffic")))
    ).alias("last_week")
    weekday = F.col("day") % 7
    return (
        _weekly_rates(history, F.lit(decay), last_week)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks - 1))))
        .select(
            "airport",
            F.date_add(F.lit(start), "day").alias("flight_date"),
            F.get("last_week", weekday).alias("baseline"),
            F.get("rates", weekday).alias("forecast"),
        )
    )


def squared_errors(forecasts: DataFrame, daily: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors of the forecast and of the baseline against actual traffic."""
    joined = forecasts.join(daily, ["airport", "flight_date"], "left")
    errors = [
        F.zeroifnull(F.sum(F.pow(F.col(name) - F.zeroifnull("traffic"), 2))).alias(
            f"{name}_squared_error"
        )
        for name in ("forecast", "baseline")
    ]
    return joined.agg(*errors).first().asDict()
