"""Rounding shared by all reported means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles at or above this magnitude have no fractional part, and ``floor``, which returns a bigint, could overflow.
_MIN_INTEGRAL_DOUBLE = float(2**52)


def round_mean(mean: Column) -> Column:
    """Round to two decimals with ties toward positive infinity: -0.125 gives -0.12. Spark's ``round`` gives -0.13."""
    scaled = mean * 100 + 0.5
    return (
        F.when(
            F.abs(scaled) < _MIN_INTEGRAL_DOUBLE, F.floor(scaled).cast("double")
        ).otherwise(scaled)
        / 100
    )


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Compute the rounded mean from a sum and a count, or null if the count is 0."""
    return round_mean(F.try_divide(total, count))
