"""Simple linear regressions, fitted in a single pass with Spark's aggregate functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.schedule import MORNING, departure_slot
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.traffic import airport_popularity


def _least_squares(y: Column, x: Column) -> list[Column]:
    """Return aggregate expressions for ``slope``, ``intercept`` and ``r_squared``.

    All three are null if x is constant, and ``r_squared`` is null if y is constant. Constant inputs are detected by
    comparing min and max, since a floating-point variance may not be exactly 0.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return [
        F.when(x_varies & y_varies, F.regr_slope(y, x))
        .when(x_varies, 0.0)
        .alias("slope"),
        F.when(x_varies & y_varies, F.regr_intercept(y, x))
        .when(x_varies, F.min(y))
        .alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
    ]


def delay_carryover_regression(flights: DataFrame) -> DataFrame:
    """Regress arrival delay on departure delay per carrier. A slope below 1 means time is made up in the air."""
    return (
        filter_complete_rows(flights, ["carrier", "dep_delay", "arr_delay"])
        .groupBy("carrier")
        .agg(
            F.count("*").alias("flights"),
            *_least_squares(F.col("arr_delay"), F.col("dep_delay"))
        )
    )


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Regress each day's mean afternoon outbound delay on its mean morning inbound delay, per airport.

    Late aircraft and crews delay subsequent departures. ``slope`` is the fraction of inbound delay that propagates to
    outbound flights. All days with both kinds of flight are weighted equally.
    """
    is_morning = departure_slot(F.col("crs_dep_time")) == MORNING
    daily = (
        filter_complete_rows(flights, ["flight_date", "crs_dep_time"])
        .groupBy(
            F.when(is_morning, F.col("dest"))
            .otherwise(F.col("origin"))
            .alias("airport"),
            "flight_date",
        )
        .agg(
            F.avg(F.when(is_morning, F.col("arr_delay"))).alias("inbound"),
            F.avg(F.when(~is_morning, F.col("dep_delay"))).alias("outbound"),
        )
    )
    return (
        filter_complete_rows(daily, ["airport", "inbound", "outbound"])
        .groupBy("airport")
        .agg(
            F.count("*").alias("days"),
            *_least_squares(F.col("outbound"), F.col("inbound"))
        )
    )


def popularity_distribution_fit(flights: DataFrame) -> DataFrame:
    """Regress ln(traffic) on ln(rank) (power law) and on rank (exponential). Higher ``r_squared`` is the better fit."""
    predictors = {
        "power_law": F.log("rank"),
        "exponential": F.col("rank").cast("double"),
    }
    fits = [
        F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("airports"),
            *_least_squares(F.log("flights"), rank)
        )
        for model, rank in predictors.items()
    ]
    return (
        airport_popularity(flights)
        .agg(F.array(fits).alias("fits"))
        .select(F.inline("fits"))
    )
