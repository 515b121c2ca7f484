"""Filter a stored table to the flight dates covered by a batch or a set of requests."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.legs import MONTH_PARTITION


def collect_flight_days(df: DataFrame, offsets: Sequence[int] = (0,)) -> list[int]:
    """Return the flight dates in ``df``, shifted by each of ``offsets``, as sorted, distinct ``unix_date`` values.

    The collected result is bounded by the number of calendar days, regardless of the row count.
    """
    days = df.select(F.unix_date("flight_date")).dropna().distinct().collect()
    return sorted({day + offset for (day,) in days for offset in offsets})


def filter_by_days(df: DataFrame, days: Sequence[int]) -> DataFrame:
    """Return the rows whose flight date is in ``days``, which must be sorted.

    Each run of consecutive days becomes a range predicate that is pushed down to the scan and prunes monthly
    partitions. An outlier date therefore does not cause the dates between it and the others to be read.
    """
    runs = (
        [day for _, day in run]
        for _, run in itertools.groupby(enumerate(days), lambda pair: pair[1] - pair[0])
    )
    bounds = [
        (f"date_from_unix_date({run[0]})", f"date_from_unix_date({run[-1]})")
        for run in runs
    ]
    predicates = ["flight_date >= {} AND flight_date <= {}"]
    if MONTH_PARTITION in df.columns:
        predicates.append(
            f"{MONTH_PARTITION} >= trunc({{}}, 'month') AND {MONTH_PARTITION} <= {{}}"
        )
    for predicate in predicates:
        df = df.filter(
            " OR ".join(itertools.starmap(predicate.format, bounds)) or "false"
        )
    return df
