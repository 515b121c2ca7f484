"""Salted joins for skewed data, where a hot key such as a hub or popular trip holds a large share of the rows."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import materialized
from skyledger.session import estimated_bytes, get_conf_bytes

# Each split targets at most 1/PIECES of the join cost. Fewer than PIECES keys can exceed that share, which bounds the
# hot key list to about a megabyte without truncating it.
PIECES = 100_000
ROWS_PER_SPLIT = 1000


def hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
    *,
    pairwise: bool = False,
    other_keys: Sequence[Sequence[str]] = (),
) -> DataFrame | None:
    """Return the hash and split count of each key that needs salting, or None if there are no hot keys.

    A key's cost is its row count, squared if the join is ``pairwise``. Splits are never much smaller than
    ``rows_per_split``. Nulls are treated like any other key. The result also covers joins on each of ``other_keys``.
    """
    count = F.col("count")
    cost = F.pow(count, 2 if pairwise else 1)
    hashes = F.array(*(F.xxhash64(*columns) for columns in (keys, *other_keys)))
    key_counts = rows.select(F.explode(hashes).alias("_hash")).groupBy("_hash").count()
    with materialized(
        key_counts.filter(count > rows_per_split), "large-keys"
    ) as large_keys:
        total_cost = large_keys.agg(F.sum(cost)).first()[0]
        if not total_cost:
            return None
        splits = F.ceil(
            F.least(count / rows_per_split, cost / total_cost * PIECES)
        ).alias("_splits")
        return rows.sparkSession.createDataFrame(
            large_keys.select("_hash", splits).filter("_splits > 1").toArrow()
        )


def lazy_hot_keys(
    rows: DataFrame, *keys: Sequence[str]
) -> Callable[[], DataFrame | None]:
    """Return a memoized callable that computes ``hot_keys`` for all the join ``keys`` in one pass over ``rows``."""
    return functools.cache(
        lambda: hot_keys(rows, keys[0], ROWS_PER_SPLIT, other_keys=keys[1:])
    )


def skew_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
    counted: Callable[[], DataFrame | None] | None = None,
    pairwise: bool = False,
) -> DataFrame:
    """Compute ``skewed.join(other, keys, how)``, distributing each hot key of ``skewed`` across multiple tasks.

    If ``other`` is within the session's broadcast threshold, Spark broadcasts it and ``skewed`` is not shuffled.
    Otherwise the keys are counted eagerly and the join is salted: a hot key's rows are distributed by a hash of
    ``spread_by``, which must vary within a key, and only the hot keys' rows in ``other`` are replicated. Unlike a
    random salt, the hash is deterministic, so a row goes to the same task when a stage is retried.

    To reuse hot keys across joins, pass the result of ``lazy_hot_keys`` as ``counted``. Set ``pairwise`` if the same
    keys are frequent on both sides of the join, as hub airports are.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A balanced join is 'inner' or 'left', not {how!r}")
    can_broadcast = estimated_bytes(other) <= get_conf_bytes(
        other.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    counted = counted or functools.partial(
        hot_keys, skewed, keys, rows_per_split, pairwise=pairwise
    )
    return salted_join(
        skewed,
        other,
        keys,
        how,
        hot=None if can_broadcast else counted(),
        spread_by=spread_by,
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: DataFrame | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner or left ``skew_join`` using ``hot`` keys precomputed by ``hot_keys``."""
    if hot is None:
        return skewed.join(other, list(keys), how)

    def with_splits(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hash", F.xxhash64(*keys)).join(
            F.broadcast(hot), "_hash", "left"
        )

    splits = F.coalesce("_splits", F.lit(1))
    salted = with_splits(skewed).select(
        *skewed.columns, F.pmod(F.xxhash64(*spread_by), splits).alias("_salt")
    )
    replicated = with_splits(other).select(
        *other.columns, F.explode(F.sequence(F.lit(0), splits - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
