"""Decomposition of arrival delay into carrier, origin and destination effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.skew import skew_join, lazy_hot_keys
from skyledger.scratch import IterationCheckpoint, materialize, materialize_with_metrics

FACTORS = ("carrier", "origin", "dest")


def fit_delay_effects(
    flights: DataFrame, penalty: float = 10.0, max_error: float = 0.005
) -> DataFrame:
    """Estimate the ``effect`` in minutes of each ``factor`` and ``code`` by ridge regression on mean-centred delays.

    Simple means confound the three factors: a carrier can look bad just because it serves a congested airport. One
    scan of the flights gives co-occurrence counts for each pair of codes. These form the normal equations, which are
    solved iteratively until every effect is within ``max_error`` of the exact solution.
    """
    terms = F.array(*(F.concat(F.lit(f"{factor}="), factor) for factor in FACTORS))
    aggregated, metrics = materialize_with_metrics(
        filter_complete_rows(flights, [*FACTORS, "arr_delay"])
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("flights"), F.sum("arr_delay").alias("total")),
        "cells",
        mean=F.sum("total") / F.sum("flights"),
    )
    by_term = aggregated.withColumn("term", F.explode(terms))
    residual = F.sum("total") - F.sum("flights") * (metrics["mean"] or 0.0)
    codes = by_term.groupBy("term").agg(
        F.sum("flights").alias("flights"), residual.alias("residual")
    )
    pairs = by_term.withColumn("other", F.explode(terms)).filter("term != other")
    pair_counts = materialize(
        pairs.groupBy("term", "other").agg(F.sum("flights").alias("shared")),
        "shared-flights",
    )
    parts = F.split("term", "=", 2)
    solution = _conjugate_gradients(codes, pair_counts, penalty, max_error)
    return solution.select(
        parts[0].alias("factor"), parts[1].alias("code"), "flights", "effect"
    )


def _conjugate_gradients(
    codes: DataFrame, pair_counts: DataFrame, penalty: float, max_error: float
) -> DataFrame:
    """Solve the normal equations with right-hand side ``residual`` and return ``codes`` with an ``effect`` column.

    The matrix has ``flights + penalty`` on the diagonal, also used as the Jacobi preconditioner, and ``pair_counts``
    off the diagonal. Every eigenvalue is at least ``penalty``, so the error is bounded by the residual norm divided by
    ``penalty``. All vectors are columns of one DataFrame, and each iteration collects only five sums.
    """
    diagonal = F.col("flights") + penalty
    hot_keys = lazy_hot_keys(pair_counts, ["other"])
    effect, residual, direction, matvec = map(
        F.col, ("effect", "residual", "direction", "image")
    )
    dot_products = {
        "squares": F.sum(residual * residual),
        "fit": F.sum(residual * residual / diagonal),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / diagonal),
        "reach": F.sum(matvec * matvec / diagonal),
    }

    def with_matvec(df: DataFrame) -> DataFrame:
        directions = df.select(F.col("term").alias("other"), "direction")
        joined = skew_join(
            pair_counts, directions, ["other"], spread_by=["term"], counted=hot_keys
        )
        off_diagonal = joined.groupBy("term").agg(
            F.sum(F.col("shared") * direction).alias("image")
        )
        return (
            df.drop("image")
            .join(off_diagonal, "term")
            .withColumn("image", matvec + diagonal * direction)
        )

    state = IterationCheckpoint("effects")
    df = codes.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    while (
        (metrics := state.advance(with_matvec(df), **dot_products))["squares"] or 0.0
    ) > (penalty * max_error) ** 2:
        alpha = metrics["fit"] / metrics["curvature"]
        beta = (
            metrics["fit"]
            - 2 * alpha * metrics["overlap"]
            + alpha * alpha * metrics["reach"]
        ) / metrics["fit"]
        df = state.rows.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        df = df.withColumn("direction", residual / diagonal + beta * direction)
    return state.rows
