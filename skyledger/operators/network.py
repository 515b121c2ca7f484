"""Shortest paths and connected components of the flight network.

Flights are aggregated into routes in one scan, and each algorithm then iterates joins on the routes until convergence,
with no iteration limit. Intermediate state is checkpointed to shared storage, so losing an executor requires
recomputing at most one iteration.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.skew import skew_join, lazy_hot_keys, hot_keys
from skyledger.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
    observe,
    scratch_folder,
)

# Each path into a hub joins to every outbound route, so splits are kept small to offset the fan-out.
_ROUTES_PER_SPLIT = 100
_STOPS_PER_STEP = 4


def aggregate_routes(flights: DataFrame, *measures: Column) -> DataFrame:
    """Compute the ``flights`` count and any ``measures`` per directed route, excluding self-loops."""
    valid_flights = flights.filter(F.col("origin") != F.col("dest"))
    return valid_flights.groupBy("origin", "dest").agg(
        F.count("*").alias("flights"), *measures
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path along every edge out of its ``dest`` to a ``next`` airport other than the path's origin."""
    outbound = edges.withColumnRenamed("dest", "next").withColumnRenamed(
        "origin", "dest"
    )
    extended = skew_join(
        paths,
        outbound,
        ["dest"],
        spread_by=["origin"],
        counted=lambda: hot_keys(outbound, ["dest"], _ROUTES_PER_SPLIT),
    )
    return extended.filter(F.col("next") != F.col("origin"))


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between every pair of connected airports.

    Runs a breadth-first search from all airports at once. Each iteration extends only the frontier (the pairs at the
    current depth) and writes only new pairs. When the frontier is no larger than the route table, it is extended by all
    known paths instead of single routes. This doubles the depth, so long, sparse paths need few iterations.
    """
    direct = aggregate_routes(flights).select("origin", "dest", F.lit(1).alias("legs"))
    routes, metrics = materialize_with_metrics(direct, "routes", farthest=F.count("*"))
    visited = routes
    new_pairs = routes
    depth = 1
    route_count = metrics["farthest"]
    while metrics["farthest"]:
        edges, stride = (
            (visited, depth) if metrics["farthest"] <= route_count else (routes, 1)
        )
        discovered = (
            _extend_paths(new_pairs.filter(F.col("legs") == depth).drop("legs"), edges)
            .groupBy("origin", F.col("next").alias("dest"))
            .agg((F.min("legs") + depth).alias("legs"))
            .join(visited, ["origin", "dest"], "left_anti")
        )
        depth += stride
        new_pairs, metrics = materialize_with_metrics(
            discovered, "pairs", farthest=F.count_if(F.col("legs") == depth)
        )
        visited = visited.unionByName(new_pairs)
    return visited


def least_delay_paths(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the path with the lowest expected delay for each requested airport pair, or nulls if none exists.

    Each route is weighted by its mean arrival delay, with early flights counted as 0.
    """
    pairs = (
        requests.filter(F.col("origin") != F.col("dest"))
        .select("origin", "dest")
        .distinct()
    )
    cost = F.avg(F.greatest("arr_delay", F.lit(0.0))).alias("cost")
    weighted_routes = aggregate_routes(
        filter_complete_rows(flights, ["arr_delay"]), cost
    ).drop("flights")
    routes = materialize(
        weighted_routes.withColumn("route", F.monotonically_increasing_id()), "routes"
    )
    shortest_paths = _compute_shortest_paths(routes, pairs.select("origin").distinct())
    route_origins = routes.select("route", F.col("origin").alias("via"))
    predecessors = materialize(
        shortest_paths.join(route_origins, "route").drop("route"), "arrivals"
    )
    requested_paths = predecessors.join(pairs, ["origin", "dest"], "left_semi")
    return pairs.join(
        _reconstruct_paths(requested_paths, predecessors), ["origin", "dest"], "left"
    )


def _compute_shortest_paths(routes: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``expected_delay`` and the path's last ``route`` per origin and reachable destination.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved by the previous one and
    writes only its own improvements. A path is replaced only by a strictly cheaper one, which prevents cycles even
    with zero-cost routes. Tracking a route ID instead of a list of stops lets each iteration use a hash
    aggregate.
    """
    pair_key = ["origin", "dest"]
    delay = F.col("expected_delay")
    candidate_cols = [
        "origin",
        F.col("next").alias("dest"),
        (delay + F.col("cost")).alias("expected_delay"),
        "route",
    ]
    aggregates = F.min(delay).alias("expected_delay"), F.min_by("route", delay).alias(
        "route"
    )

    improved = routes.join(origins, "origin").withColumnRenamed(
        "cost", "expected_delay"
    )
    scratch_dir = scratch_folder(routes.sparkSession, "paths")
    reader = routes.sparkSession.read.schema(improved.schema)
    for step in itertools.count():
        observed, observation = observe(improved, paths=F.count("*"))
        observed.write.parquet(step_dir := storage.join(scratch_dir, f"step={step}"))
        known = reader.parquet(scratch_dir)
        if not observation.get["paths"]:
            return known.groupBy(pair_key).agg(*aggregates)
        candidates = _extend_paths(
            reader.parquet(step_dir).drop("route"), routes
        ).select(candidate_cols)
        candidates = candidates.unionByName(
            known.select(*pair_key, delay.alias("standing")), allowMissingColumns=True
        )
        best = candidates.groupBy(pair_key).agg(
            *aggregates, F.min("standing").alias("standing")
        )
        improved = best.filter(F.isnull("standing") | (delay < F.col("standing"))).drop(
            "standing"
        )


def _reconstruct_paths(paths: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Build each path's ``stops`` by following ``predecessors`` from its last stop, ``via``, back to the origin."""
    base_cols = ["origin", "dest", "expected_delay"]
    is_finished = F.col("via") == F.col("origin")
    previous_stops = predecessors.select(
        "origin", F.col("dest").alias("via"), F.col("via").alias("before")
    )
    paths = paths.select(*base_cols, "via", F.array("via", "dest").alias("stops"))
    finished = []
    unfinished = True
    while unfinished:
        for _ in range(_STOPS_PER_STEP):
            paths = paths.join(previous_stops, ["origin", "via"], "left").select(
                *base_cols,
                F.coalesce("before", "via").alias("via"),
                F.array_compact(F.array_prepend("stops", F.col("before"))).alias(
                    "stops"
                ),
            )
        paths, metrics = materialize_with_metrics(
            paths, "stops", unfinished=F.count_if(~is_finished)
        )
        finished.append(paths.filter(is_finished).drop("via"))
        paths = paths.filter(~is_finished)
        unfinished = metrics["unfinished"]
    return functools.reduce(DataFrame.unionByName, finished)


def carrier_network_components(flights: DataFrame) -> DataFrame:
    """Find each carrier's connected components and their sizes, identifying each by its lowest airport code.

    Edges are rewired to the minimum neighbour until every component is a star, which takes a logarithmic number of
    iterations even on long chains (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoints = filter_complete_rows(flights, ["carrier", "origin", "dest"]).select(
        "carrier",
        F.greatest("origin", "dest").alias("airport"),
        F.least("origin", "dest").alias("lower"),
    )
    initial_edges = materialize(endpoints.distinct(), "links")
    node_key = ["carrier", "airport"]

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*node_key).agg(F.min("lower").alias("lowest"))

    state = IterationCheckpoint("components")
    edges = initial_edges.filter(F.col("airport") != F.col("lower")).withColumn(
        "rewired", F.lit(True)
    )
    while state.advance(edges, rewired=F.count_if("rewired"))["rewired"]:
        # Large-star step: connect each airport's higher neighbours to its minimum neighbour.
        min_neighbours = get_min_neighbours(state.rows).withColumnRenamed(
            "airport", "lower"
        )
        large_star = skew_join(
            state.rows,
            min_neighbours,
            ["carrier", "lower"],
            "left",
            spread_by=["airport"],
        )
        large_star = large_star.groupBy(
            *node_key, F.coalesce("lowest", "lower").alias("lower")
        ).agg(F.bool_or(F.col("lowest").isNotNull()).alias("rewired"))
        # Small-star step: connect each airport's remaining lower neighbours to its minimum neighbour.
        is_min_neighbour = F.col("lower") == F.col("lowest")
        edges = (
            skew_join(
                large_star,
                get_min_neighbours(large_star),
                node_key,
                spread_by=["lower"],
                counted=lazy_hot_keys(state.rows, node_key),
            )
            .groupBy(
                "carrier",
                F.when(is_min_neighbour, F.col("airport"))
                .otherwise(F.col("lower"))
                .alias("airport"),
                F.col("lowest").alias("lower"),
            )
            .agg(F.bool_or(F.col("rewired") | ~is_min_neighbour).alias("rewired"))
        )

    airports = initial_edges.select(
        "carrier", F.explode(F.array("airport", "lower")).alias("airport")
    ).distinct()
    members = airports.join(state.rows, node_key, "left").select(
        *node_key, F.coalesce("lower", "airport").alias("component")
    )
    members = materialize(members, "members")
    sizes = members.groupBy("carrier", "component").agg(F.count("*").alias("airports"))
    members_with_size = skew_join(
        members, sizes, ["carrier", "component"], spread_by=["airport"]
    )
    return members_with_size.select(*node_key, "component", "airports")
