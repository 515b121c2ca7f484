"""PageRank over the flight network.

A random walk starts at every airport and takes another flight with probability ``damping``. PageRank is the expected
number of visits per airport, normalized to sum to 1, so dangling nodes (airports with no departures) need no special
handling. The job tracks two values per airport: the accumulated ``visits`` and the residual mass not yet propagated.
A residual of ``r`` at every airport means the visits are underestimated by the fraction ``r``, so the range of the
residuals gives an exact error bound.

Plain power iteration would take about sixty shuffles. Instead, reduced-rank extrapolation combines the last few hops
to minimize the residual, which typically needs fewer than twenty.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.network import aggregate_routes
from skyledger.operators.skew import ROWS_PER_SPLIT, skew_join, hot_keys, salted_join
from skyledger.scratch import IterationCheckpoint, materialize

_HOPS = [f"hop{number}" for number in range(9)]


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each airport's PageRank ``score`` within a relative error of ``tolerance``, ignoring self-loops."""
    transitions = materialize(
        _build_transitions(materialize(aggregate_routes(flights), "routes"), damping),
        "moves",
    )
    hot_airports = hot_keys(transitions, ["airport"], ROWS_PER_SPLIT)
    scores = transitions.filter("stays").select(
        "airport", F.lit(0.0).alias("visits"), F.lit(1.0).alias(_HOPS[0])
    )
    inner_products = {
        a + b: F.sum(F.col(a) * F.col(b))
        for a, b in itertools.combinations_with_replacement(_HOPS, 2)
    }
    state = IterationCheckpoint("pagerank")
    min_residual = math.inf
    while True:
        for hop in _HOPS[1:]:
            scores = _propagate_scores(scores, transitions, hot_airports, hop)
        metrics = state.advance(scores, **inner_products)
        gram = np.array(
            [[metrics[min(a, b) + max(a, b)] or 0.0 for b in _HOPS] for a in _HOPS]
        )
        weights = _solve_extrapolation_weights(gram, min_residual)
        min_residual = min(min_residual, weights @ gram @ weights)
        new_visits = F.col("visits") + _weighted_hop_sum(1 - np.cumsum(weights))
        scores = state.rows.select(
            "airport",
            new_visits.alias("visits"),
            _weighted_hop_sum(weights).alias(_HOPS[0]),
        )
        low, high, total_visits = scores.agg(
            F.min(_HOPS[0]), F.max(_HOPS[0]), F.sum("visits")
        ).first()
        if total_visits is None or (
            high < 1 and 1 - low <= (1 - high) * (1 + tolerance)
        ):
            return scores.select(
                "airport", (F.col("visits") / F.lit(total_visits)).alias("score")
            )


def _build_transitions(routes: DataFrame, damping: float) -> DataFrame:
    """Build route transition probabilities (``chance``), plus a self-loop (``stays``) to keep each airport's state."""
    departures = routes.groupBy("origin").agg(F.sum("flights").alias("departures"))
    outbound = skew_join(routes, departures, ["origin"], spread_by=["dest"]).select(
        F.col("origin").alias("airport"),
        "dest",
        (damping * F.col("flights") / F.col("departures")).alias("chance"),
    )
    airports = routes.select(
        F.explode(F.array("origin", "dest")).alias("airport")
    ).distinct()
    self_loops = airports.withColumns({"dest": F.col("airport"), "chance": F.lit(0.0)})
    return outbound.unionByName(self_loops).withColumn(
        "stays", F.col("airport") == F.col("dest")
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, hot_airports: DataFrame | None, hop: str
) -> DataFrame:
    """Propagate the last column of ``scores`` one step along ``transitions`` and add the result as column ``hop``."""
    retained_cols = [
        F.sum(F.when(F.col("stays"), F.col(name))).alias(name)
        for name in scores.columns[1:]
    ]
    incoming_mass = F.sum(F.col(scores.columns[-1]) * F.col("chance")).alias(hop)
    joined = salted_join(
        transitions, scores, ["airport"], hot=hot_airports, spread_by=["dest"]
    )
    return joined.groupBy(F.col("dest").alias("airport")).agg(
        *retained_cols, incoming_mass
    )


def _weighted_hop_sum(weights: np.ndarray) -> Column:
    return sum(F.col(hop) * float(weight) for hop, weight in zip(_HOPS, weights))


def _solve_extrapolation_weights(gram: np.ndarray, min_residual: float) -> np.ndarray:
    """Solve for the weights that sum to 1 and minimize the squared residual, given the Gram matrix of the hops.

    Extrapolation can stall. If it does not halve the best residual so far, fall back to the last hop (plain power
    iteration), which always converges.
    """
    regularized = gram + np.diag(1e-13 * np.diag(gram) + 1e-100)
    weights = np.linalg.solve(regularized, np.ones(len(gram)))
    weights /= weights.sum()
    return (
        weights
        if weights @ gram @ weights <= min_residual / 2
        else np.eye(len(gram))[-1]
    )
