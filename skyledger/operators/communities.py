"""Community detection on the airport network.

Groupings are scored by modularity, which measures how many more flights stay within groups than expected by chance.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.network import aggregate_routes
from skyledger.operators.skew import skew_join
from skyledger.scratch import IterationCheckpoint, materialize, materialized


@dataclass(frozen=True)
class _Grouping:
    """An assignment of airports to groups.

    ``ties`` holds the edge weight (``flights``) between each ``airport`` and each adjacent ``group``, always including
    its current group (``home``). Each row also has the airport's weighted degree (``ends``). ``sizes`` holds each
    group's total degree (``group_ends``). ``chance`` times the product of two degrees is their expected edge weight.
    """

    ties: DataFrame
    sizes: DataFrame
    chance: float
    modularity: float

    @property
    def members(self) -> DataFrame:
        return self.ties.filter(F.col("group") == F.col("home"))


def detect_airport_communities(
    flights: DataFrame, resolution: float = 1.0, min_gain: float = 1e-4
) -> DataFrame:
    """Return each ``airport`` with its ``community``, ``flights`` to and from other airports, and ``internal_share``.

    Each airport starts in its own group. As in the Louvain method, steps alternate between moving single airports and
    whole groups to the neighbouring group with the highest modularity gain. Moves are applied simultaneously, so a
    step is accepted only if modularity increases. The search stops when neither step gains at least ``min_gain``.
    Label propagation is unsuitable here because the main hub's community would absorb every airport.

    Each community is named after its busiest airport. A higher ``resolution`` produces smaller communities.
    """
    edges = materialize(_build_edges(aggregate_routes(flights)), "links")
    singletons = (
        edges.groupBy("airport")
        .agg(F.sum("flights").alias("ends"))
        .withColumn("home", F.col("airport"))
    )
    active, standby = (
        (IterationCheckpoint("ties"), IterationCheckpoint("sizes")) for _ in range(2)
    )
    best = _evaluate_grouping(edges, singletons, resolution, *active)
    steps = itertools.cycle([_move_airports, _merge_groups])
    stalled_steps = 0
    while stalled_steps < 2:
        with materialized(next(steps)(best), "members") as members:
            candidate = _evaluate_grouping(edges, members, resolution, *standby)
        stalled_steps = (
            0
            if candidate.modularity >= best.modularity + min_gain
            else stalled_steps + 1
        )
        if candidate.modularity > best.modularity:
            best, active, standby = candidate, standby, active

    busiest = F.min_by("airport", F.struct(-F.col("ends"), "airport")).alias(
        "community"
    )
    labelled = skew_join(
        best.members,
        best.members.groupBy("home").agg(busiest),
        ["home"],
        spread_by=["airport"],
    )
    internal_share = (F.col("flights") / F.col("ends")).alias("internal_share")
    return labelled.select(
        "airport", "community", F.col("ends").alias("flights"), internal_share
    )


def _build_edges(routes: DataFrame) -> DataFrame:
    """Build undirected ``airport``-``neighbour`` edges weighted by ``flights``, plus zero-weight self-loops."""
    endpoint_pairs = itertools.product(["origin", "dest"], repeat=2)
    edge_cols = [
        value
        for src, dst in endpoint_pairs
        for value in (src, dst, F.col("flights") * int(src != dst))
    ]
    stacked = routes.select(
        F.stack(F.lit(4), *edge_cols).alias("airport", "neighbour", "flights")
    )
    return stacked.groupBy("airport", "neighbour").agg(
        F.sum("flights").alias("flights")
    )


def _evaluate_grouping(
    edges: DataFrame,
    members: DataFrame,
    resolution: float,
    weights: IterationCheckpoint,
    degrees: IterationCheckpoint,
) -> _Grouping:
    """Build and score the grouping given by ``members``: each ``airport``, its degree ``ends`` and its group ``home``.

    Overwrites the ``weights`` and ``degrees`` checkpoints, so only the best grouping and one candidate are stored.
    """
    neighbours = members.select(
        F.col("airport").alias("neighbour"), F.col("home").alias("group")
    )
    by_group = skew_join(
        edges, neighbours, ["neighbour"], spread_by=["airport"]
    ).groupBy("airport", "group")
    group_edges = by_group.agg(F.sum("flights").alias("flights"))
    weights.advance(skew_join(group_edges, members, ["airport"], spread_by=["group"]))

    internal = F.sum(F.when(F.col("group") == F.col("home"), F.col("flights"))).alias(
        "internal"
    )
    total_degree = F.sum("group_ends")
    expected = resolution * F.sum(F.pow("group_ends", 2)) / total_degree
    metrics = degrees.advance(
        weights.rows.groupBy("group").agg(
            F.sum("flights").alias("group_ends"), internal
        ),
        chance=F.zeroifnull(resolution / total_degree),
        modularity=F.zeroifnull((F.sum("internal") - expected) / total_degree),
    )
    return _Grouping(weights.rows, degrees.rows.drop("internal"), **metrics)


def _find_best_moves(
    weights: DataFrame, node_col: str, grouping: _Grouping
) -> DataFrame:
    """Choose a ``target`` group for each node in ``node_col``. A node moves only to a strictly better group."""
    is_current = F.col("group") == F.col("home")
    other_degree = F.col("group_ends") - F.when(is_current, F.col("ends")).otherwise(0)
    gain = F.when(
        other_degree > 0,
        F.col("flights") - grouping.chance * F.col("ends") * other_degree,
    ).otherwise(0)
    candidates = (
        skew_join(weights, grouping.sizes, ["group"], spread_by=[node_col])
        .groupBy(node_col, "ends")
        .agg(
            F.max_by(
                F.struct("group_ends", "group"), F.struct(gain, is_current, "group")
            ).alias("best"),
            F.max(F.when(is_current, F.struct("group_ends", "group"))).alias("own"),
        )
    )
    # Two whole groups could swap indefinitely, so a whole group may only move to the one with the higher degree.
    can_move = (F.col("ends") < F.col("own.group_ends")) | (
        F.col("best") > F.col("own")
    )
    target = F.when(can_move, F.col("best.group")).otherwise(F.col("own.group"))
    return candidates.select(node_col, "ends", target.alias("target"))


def _move_airports(grouping: _Grouping) -> DataFrame:
    return _find_best_moves(grouping.ties, "airport", grouping).withColumnRenamed(
        "target", "home"
    )


def _merge_groups(grouping: _Grouping) -> DataFrame:
    """Merge each group into its target group, unless the target also has a proposed move."""
    group_edges = grouping.ties.groupBy("home", "group").agg(
        F.sum("flights").alias("flights")
    )
    weights = skew_join(
        group_edges, grouping.sizes.toDF("home", "ends"), ["home"], spread_by=["group"]
    )
    moves = (
        _find_best_moves(weights, "home", grouping)
        .filter(F.col("target") != F.col("home"))
        .drop("ends")
    )
    moves = moves.join(
        moves.select(F.col("home").alias("target")), "target", "left_anti"
    )
    joined = grouping.members.join(moves, "home", "left")
    return joined.select("airport", "ends", F.coalesce("target", "home").alias("home"))
