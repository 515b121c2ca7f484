"""Ranking operators. Ranks are consecutive and start at 1; ``order`` must always break all ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``within`` group, with a ``rank`` column.

    Spark limits each task to ``k`` rows per group before the shuffle, so a large group never lands in a single task.
    """
    if not within:
        df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def rank_all(df: DataFrame, order: Order, within: Sequence[str] = ()) -> DataFrame:
    """Add a ``rank`` to every row, overall or per ``within`` group. Group keys must be non-null.

    A plain window would sort each group in a single task. This uses a distributed sort instead and offsets each
    partition's row numbers by the row count of the preceding partitions. The only window runs over those counts.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "ranking",
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy("_partition", *within)
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
            - F.col("_first"),
        )
    )
    rank = (F.col("_position") + F.col("_offset") + 1).cast("int")
    return sorted_df.join(offsets, ["_partition", *within]).select(
        *df.columns, rank.alias("rank")
    )
