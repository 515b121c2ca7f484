"""Sample a corpus to target token shares by source, language and topic, using iterative proportional fitting (raking).

Spark sums the tokens per cell, i.e. per combination of the three. Raking then rescales each margin in turn until all
meet their targets (Deming and Stephan, 1940), capping each cell at its available tokens. The fitted fraction of a
cell's tokens is the sampling probability for each of its documents.

An exponent target gives every value its own share, including null. A target with explicit shares pools null and all
unlisted values into one bucket. The cells are a Spark table, which is raked on the driver only if it is small.
"""

import functools
import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import uniform
from skyledger.operators.skew import skew_join, hot_keys, salted_join
from skyledger.scratch import IterationCheckpoint, materialize_with_metrics

# Keywords used to assign topics when the corpus has no topic labels. The first matching topic takes precedence.
TOPIC_CUES = {
    "legal": ("License", "license", "Copyright", "copyright", "rights reserved"),
    "technical": (" = ", "();", "```", "</"),
    "contact": ("@",),
    "listing": (" | ", "\t"),
}

# Either explicit shares by value (the key None covers all other values), or an exponent applied to the current shares.
Target = Mapping[str | None, float] | float

# Maximum number of cells to rake in memory. Larger tables use joins; both methods give the same probabilities.
IN_MEMORY_CELLS = 100_000

_TOLERANCE = 1e-4
_MAX_SWEEPS = 500
_STALLED_SWEEPS = 10
# A value whose target needs all its tokens (up to rounding) is saturated: it gets a factor no other margin can offset.
_ALL, _WHOLE = 1 - 1e-9, 1e100


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_CUES
) -> Column:
    """Return the first topic with any of its ``keywords`` in ``text``, or ``general`` if none match."""
    matches = (
        F.when(functools.reduce(operator.or_, map(text.contains, terms)), topic)
        for topic, terms in keywords.items()
    )
    return F.coalesce(*matches, F.lit("general"))


def _iterate_until_converged(run_sweep: Callable[[], float]) -> float:
    """Call ``run_sweep`` until its error converges or stalls, up to ``_MAX_SWEEPS`` times. Return the final error."""
    errors = [run_sweep()]
    while errors[-1] >= _TOLERANCE and len(errors) < _MAX_SWEEPS:
        if (
            len(errors) >= _STALLED_SWEEPS
            and np.ptp(errors[-_STALLED_SWEEPS:]) < _TOLERANCE / 100
        ):
            break
        errors.append(run_sweep())
    return errors[-1]


def rake(
    tokens: np.ndarray, margins: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each cell's sampling probability and the largest margin error as a fraction of the budget.

    Each array in ``margins`` holds the cells' values as indices into that margin's token counts in ``targets``. A
    cell's probability is the product of one factor per value, capped at 1. A margin's error is summed over its values,
    since in a long tail each individual error is tiny even when the mixture is far off target.
    """
    factors = np.ones(len(tokens))
    saturated = [
        target >= _ALL * np.bincount(codes, tokens, len(target))
        for codes, target in zip(margins, targets)
    ]

    def run_sweep() -> float:
        error = 0.0
        for codes, target, is_saturated in zip(margins, targets, saturated):
            expected = np.bincount(codes, tokens * factors.clip(max=1), len(target))
            error = max(error, np.abs(expected - target).sum() / target.sum())
            steps = np.where(is_saturated, _WHOLE, target / expected.clip(1 / _WHOLE))
            factors[:] = (factors * steps[codes]).clip(max=_WHOLE)
        return error

    error = _iterate_until_converged(run_sweep)
    return factors.clip(max=1), error


class _Margin:
    """Per-value token targets for the field ``name`` of ``cells``.

    A value's target is its weight times a scale derived from the budget. The weight is its ``listed`` share times its
    token count raised to ``power``. For values with at most ``rare`` tokens, the target is capped at their token count.
    """

    def __init__(self, cells: DataFrame, name: str, target: Target, min_share: float):
        self.value = F.col("cell")[name]
        is_explicit = isinstance(target, Mapping)
        self.listed = F.lit(1.0)
        self.power = 0.0 if is_explicit else float(target)
        if is_explicit:
            share_exprs = (
                F.when(self.value == F.lit(value), float(share))
                for value, share in target.items()
            )
            self.listed = F.coalesce(*share_exprs, F.lit(float(target.get(None, 0))))
        # Group values by size to keep the collected result small: n tokens allow fewer than sqrt(2n) distinct sizes.
        totals = cells.groupBy(self.value, self.listed.alias("listed")).agg(
            F.sum("tokens").alias("tokens")
        )
        sizes = (
            totals.filter("tokens > 0").groupBy("tokens", "listed").count().toArrow()
        )
        sizes = sizes.sort_by([("tokens", "ascending"), ("listed", "ascending")])
        tokens, shares, count = (column.to_numpy() for column in sizes.columns)
        if (shares < 0).any() or not shares.any():
            raise ValueError(
                f"A target needs a positive share for a value with tokens, and no negative one: {target}"
            )
        self.rare = (
            0.0
            if is_explicit
            else float(min(min_share * (tokens @ count), tokens.max() - 1))
        )

        weights = shares * tokens**self.power
        nonzero = np.flatnonzero(weights)
        order = nonzero[np.argsort(tokens[nonzero] / weights[nonzero], kind="stable")]
        self._whole_at, self._is_rare = (
            tokens[order] / weights[order],
            tokens[order] <= self.rare,
        )
        self._tokens = (tokens * count)[order]
        self._weights = (weights * count)[order]

    def largest_budget(self) -> float:
        """Return the largest token budget allowed by this margin alone.

        Maximizes retained tokens times the fraction of the targets they fill, with only rare values allowed to fall
        short. This stops a few tiny values from shrinking the mixture, while a heavy tail still gets its share.
        """
        retained = self._tokens.cumsum() + self._whole_at * (
            self._weights.sum() - self._weights.cumsum()
        )
        is_feasible = self._whole_at <= self._whole_at[~self._is_rare].min()
        return float(retained[np.argmax(is_feasible * retained**2 / self._whole_at)])

    def scale(self, budget: float) -> float:
        """Return the tokens per unit weight needed to fill ``budget``, redistributing the shortfall of rare values."""
        tokens, weights = (
            np.append(0, array[self._is_rare].cumsum())
            for array in (self._tokens, self._weights)
        )
        return float(((budget - tokens) / (self._weights.sum() - weights)).max())


class _MemoryRaking:
    """In-memory raking for cell tables small enough to collect to the driver."""

    def __init__(self, cells: DataFrame, margins: Sequence[_Margin]):
        columns = [
            column for margin in margins for column in (margin.value, margin.listed)
        ]
        aliased = (column.alias(f"_{i}") for i, column in enumerate(columns))
        self._cells = cells.select("cell", "tokens", *aliased).orderBy("cell").toArrow()
        self._spark = cells.sparkSession
        self._margins = margins

    def rake(self, budget: float) -> float:
        tokens = self._cells["tokens"].to_numpy()
        columns = self._cells.columns
        codes = []
        targets = []
        for margin, values, shares in zip(self._margins, columns[2::2], columns[3::2]):
            codes.append(
                values.combine_chunks().dictionary_encode("encode").indices.to_numpy()
            )
            available = np.bincount(codes[-1], tokens)
            first_indices = np.unique(codes[-1], return_index=True)[1]
            target = (
                margin.scale(budget)
                * shares.to_numpy()[first_indices]
                * available.clip(1) ** margin.power
            )
            targets.append(
                np.where(
                    available <= margin.rare, np.minimum(target, available), target
                )
            )
        self._probabilities, error = rake(tokens, codes, targets)
        return error

    def cells(self) -> DataFrame:
        fitted = self._cells.select(["cell", "tokens"]).append_column(
            "probability", pa.array(self._probabilities)
        )
        return self._spark.createDataFrame(fitted)


class _JoinRaking:
    """Distributed version of ``rake`` for any number of cells, using one aggregation and one join per margin."""

    def __init__(self, cells: DataFrame, margins: Sequence[_Margin]):
        self._cells, self._margins = cells, margins
        self._factors = IterationCheckpoint("raked-cells")
        self._steps = IterationCheckpoint("raking-steps")
        self._hot = [
            hot_keys(self._keyed(cells, margin), ["value"]) for margin in margins
        ]

    @staticmethod
    def _keyed(cells: DataFrame, margin: _Margin) -> DataFrame:
        """Add the margin's join key, wrapped in a struct to make the join null-safe."""
        return cells.withColumn(
            "value", F.struct(margin.value.alias("name"), margin.listed.alias("listed"))
        )

    def rake(self, budget: float) -> float:
        cells, available, expected = (
            self._cells.withColumn("factor", F.lit(1.0)),
            F.col("present"),
            F.col("drawn"),
        )
        sum_exprs = F.sum("tokens").alias("present"), F.expr(
            "sum(tokens * least(factor, 1)) AS drawn"
        )

        def run_sweep() -> float:
            nonlocal cells
            error = 0.0
            for margin, skewed_keys in zip(self._margins, self._hot):
                target = (
                    margin.scale(budget)
                    * F.col("value.listed")
                    * F.greatest(available, F.lit(1)) ** margin.power
                )
                target = F.when(
                    available <= margin.rare, F.least(target, available)
                ).otherwise(target)
                step = F.when(target >= _ALL * available, _WHOLE).otherwise(
                    target / F.greatest(expected, F.lit(1 / _WHOLE))
                )
                keyed, abs_error = self._keyed(cells, margin), F.abs(
                    expected - target
                ).alias("miss")
                steps = (
                    keyed.groupBy("value")
                    .agg(*sum_exprs)
                    .select("value", step.alias("step"), abs_error)
                )
                error = max(
                    error,
                    self._steps.advance(steps, miss=F.sum("miss"))["miss"] / budget,
                )
                joined = salted_join(
                    keyed,
                    self._steps.rows,
                    ["value"],
                    hot=skewed_keys,
                    spread_by=["cell"],
                )
                factor = F.least(F.col("factor") * F.col("step"), F.lit(_WHOLE))
                self._factors.advance(
                    joined.select("cell", "tokens", factor.alias("factor"))
                )
                cells = self._factors.rows
            return error

        return _iterate_until_converged(run_sweep)

    def cells(self) -> DataFrame:
        return self._factors.rows.selectExpr(
            "cell", "tokens", "least(factor, 1) AS probability"
        )


def _rake_to_largest_budget(rake_fn: Callable[[float], float], high: float) -> float:
    """Bisect for the largest budget up to ``high`` that fits as well as a tiny one, rake to it and return the error."""
    if (error := rake_fn(high)) < _TOLERANCE:
        return error
    low = high * 1e-9
    max_error = rake_fn(low) + _TOLERANCE
    if error <= max_error:
        low = high
    while high > 1.002 * low:
        middle = (low * high) ** 0.5
        low, high = (middle, high) if rake_fn(middle) <= max_error else (low, middle)
    return rake_fn(low)


class Mixture(NamedTuple):
    """A fitted mixture: the ``values`` listed by explicit targets, and ``cells`` with ``probability`` and ``tokens``.

    ``gap`` is the largest margin error caused by infeasible targets, as a fraction of the budget. A rare value that is
    kept in full counts as meeting its target.
    """

    values: dict[str, list]
    cells: DataFrame
    gap: float


def _cell_key(margins: Sequence[str], values: Mapping[str, list]) -> Column:
    """Build a struct key from the ``margins`` columns. For columns in ``values``, unlisted values map to null."""
    pooled = {
        name: F.when(F.col(name).isin(listed), F.col(name))
        for name, listed in values.items()
    }
    return F.struct(
        *(pooled.get(name, F.col(name)).alias(name) for name in margins)
    ).alias("cell")


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    *,
    token_budget: float | None = None,
    min_share: float = 0.002,
) -> Mixture:
    """Fit sampling probabilities by raking the ``n_tokens`` of ``docs`` to the per-column ``targets``.

    With an exponent target, a value with at most ``min_share`` of the tokens is rare: if it cannot fill its target, it
    is kept in full and the shortfall is redistributed. Without a ``token_budget``, as many tokens are kept as the
    targets allow. Null or negative token counts are treated as zero, and duplicate rows are each counted.
    """
    values = {
        name: sorted({*target} - {None})
        for name, target in targets.items()
        if isinstance(target, Mapping)
    }
    tokens = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    cells = docs.groupBy(_cell_key(list(targets), values)).agg(tokens)
    cells, metrics = materialize_with_metrics(
        cells, "token-sums", cells=F.count("*"), tokens=F.sum("tokens")
    )
    if not metrics["tokens"]:
        return Mixture(values, cells.withColumn("probability", F.lit(1.0)), 0.0)
    margins = [
        _Margin(cells, name, target, min_share) for name, target in targets.items()
    ]
    solver = (_MemoryRaking if metrics["cells"] <= IN_MEMORY_CELLS else _JoinRaking)(
        cells, margins
    )
    if token_budget is None:
        error = _rake_to_largest_budget(
            solver.rake, min(margin.largest_budget() for margin in margins)
        )
    else:
        error = solver.rake(token_budget)
    # Raking keeps a value with no tokens in full even if its share is zero, so exclude zero shares explicitly.
    has_share = functools.reduce(
        operator.and_, (margin.listed > 0 for margin in margins)
    )
    return Mixture(
        values,
        solver.cells().withColumn(
            "probability", F.col("probability") * has_share.cast("int")
        ),
        error,
    )


def default_sampling_key() -> Column:
    """Return the default sampling key, a hash of the document's id and text."""
    return F.xxhash64("doc_id", "text")


def sample_mixture(
    docs: DataFrame, mixture: Mixture, *, key: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag to ``docs``.

    Sampling is deterministic given ``seed`` and ``key``, so reruns and duplicate rows get the same result. Empty texts
    are sampled like any other document in their cell. Cells not seen during fitting have probability 0.
    """
    cell = _cell_key(mixture.cells.schema["cell"].dataType.names, mixture.values)
    draw = uniform(default_sampling_key() if key is None else key, F.lit(seed))
    rows = docs.select(F.struct("*").alias("whole"), cell, draw.alias("draw"))
    probability = F.coalesce("probability", F.lit(0.0))
    updated_row = (
        F.col("whole")
        .withField("probability", probability)
        .withField("sampled", F.col("draw") < probability)
    )
    joined = skew_join(
        rows, mixture.cells.drop("tokens"), ["cell"], "left", spread_by=["draw"]
    )
    return joined.select(updated_row.alias("whole")).select("whole.*")
