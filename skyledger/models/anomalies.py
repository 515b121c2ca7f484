"""Anomaly detection on each airport's daily departure delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.schedule import month_start
from skyledger.operators.cleaning import filter_complete_rows

# A single extreme delay should not dominate its day, so days are compared on an asinh scale. The scale is linear near
# zero and logarithmic, but unbounded, beyond roughly this many minutes.
_DAMPING_MINUTES = 45.0
# Shrinkage priors: an effect gets half weight when estimated from this many flights or days.
_PRIOR_FLIGHTS = 20
_PRIOR_DAYS = 4
# Lower bound on an airport's day-to-day standard deviation, in minutes.
_MIN_SPREAD = 1.0
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def detect_delay_anomalies(
    flights: DataFrame, threshold: float = 4.0, min_flights: int = 3
) -> DataFrame:
    """Return one row per origin and day with ``avg_delay``, ``expected_delay``, ``score`` and an anomaly flag.

    Each airport is modelled separately as a baseline plus effects for that day's carriers, the month and the weekday.
    Month and weekday effects are medians over days, which makes them robust to outliers such as storms. As a result,
    ``expected_delay`` describes a typical day and is slightly below the long-run mean.

    ``score`` is the day's residual in standard deviations, accounting for both the airport's between-day variance and
    the sampling variance of a mean over few flights. Delays are not clipped, so a longer one always scores higher.
    A day is flagged ``unusual`` if it has at least ``min_flights`` and its absolute score is at least ``threshold``.

    The first aggregation reduces each airport to one row per day and carrier, regardless of its flight count.
    """
    by_origin = Window.partitionBy("origin")
    daily = _aggregate_daily_delays(flights).withColumns(
        {"month": month_start("flight_date"), "weekday": F.weekday("flight_date")}
    )
    residual = F.col("damped") - F.col("expected_damped")
    raw_residual = F.col("avg_delay") - F.col("expected_delay")
    for season_keys in (), ("month",), ("weekday",):
        window = Window.partitionBy("origin", *season_keys)
        weight = F.count("*").over(window) / (F.count("*").over(window) + _PRIOR_DAYS)
        residuals = {"expected_damped": residual, "expected_delay": raw_residual}
        daily = daily.withColumns(
            {
                c: F.col(c) + weight * F.median(r).over(window)
                for c, r in residuals.items()
            }
        )

    flight_variance = F.try_divide(
        F.sum("scatter").over(by_origin), F.sum(F.col("flights") - 1).over(by_origin)
    )
    daily = daily.withColumn("chance", F.zeroifnull(flight_variance) / F.col("flights"))
    robust_variance = F.pow(
        _MAD_TO_SIGMA * F.median(F.abs(residual)).over(by_origin), 2
    )
    day_variance = F.greatest(
        robust_variance - F.median("chance").over(by_origin), F.lit(_MIN_SPREAD**2)
    )
    score = residual / F.sqrt(day_variance + F.col("chance"))
    scored = daily.select(
        "origin",
        "flight_date",
        "flights",
        "avg_delay",
        "expected_delay",
        score.alias("score"),
    )
    return scored.withColumn(
        "unusual", (F.abs("score") >= threshold) & (F.col("flights") >= min_flights)
    )


def _aggregate_daily_delays(flights: DataFrame) -> DataFrame:
    """Aggregate raw and damped delays by origin and day, with expected values from the airport mean and carrier mix."""
    damped = _DAMPING_MINUTES * F.asinh(F.col("dep_delay") / _DAMPING_MINUTES)
    daily_by_carrier = (
        filter_complete_rows(flights, ["origin", "flight_date", "dep_delay"])
        .groupBy("origin", "flight_date", "carrier")
        .agg(
            F.count("*").alias("flights"),
            F.sum("dep_delay").alias("delay"),
            F.sum(damped).alias("damped"),
            F.sum(damped * damped).alias("squares"),
        )
    )

    def sum_by(name: str, *keys: str) -> Column:
        return F.sum(name).over(Window.partitionBy("origin", *keys))

    def estimate(name: str) -> Column:
        prior = _PRIOR_FLIGHTS * sum_by(name) / sum_by("flights")
        return (
            F.col("flights")
            * (sum_by(name, "carrier") + prior)
            / (sum_by("flights", "carrier") + _PRIOR_FLIGHTS)
        )

    count = F.sum("flights")
    return (
        daily_by_carrier.withColumns(
            {"expected_delay": estimate("delay"), "expected_damped": estimate("damped")}
        )
        .groupBy("origin", "flight_date")
        .agg(
            count.alias("flights"),
            (F.sum("delay") / count).alias("avg_delay"),
            *(
                (F.sum(name) / count).alias(name)
                for name in ("damped", "expected_delay", "expected_damped")
            ),
            (F.sum("squares") - F.pow(F.sum("damped"), 2) / count).alias("scatter"),
        )
    )
