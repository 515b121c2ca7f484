"""Tests that validate the graph algorithms against in-memory reference implementations."""

import collections
import heapq
import itertools
import statistics

import numpy as np
import pytest

from skyledger.operators import network
from skyledger.operators.communities import detect_airport_communities
from skyledger.operators.pagerank import airport_pagerank
from skyledger.plans import network as queries
from tests.helpers import assert_rows, flight_table, table_rows, trip_requests


def flown(routes) -> list[dict]:
    return [
        {"carrier": "C1", "origin": origin, "dest": dest, "arr_delay": 0.0}
        for origin, dest in routes
    ]


def get_valid_routes(flights: list[dict]) -> list[tuple[str, str]]:
    routes = [(flight["origin"], flight["dest"]) for flight in flights]
    return [route for route in routes if None not in route and route[0] != route[1]]


def exact_pagerank(routes: list[tuple[str, str]]) -> dict[str, float]:
    airports = sorted({airport for route in routes for airport in route})
    n = len(airports)
    adjacency = np.zeros((len(airports), len(airports)))
    for origin, dest in routes:
        adjacency[airports.index(origin), airports.index(dest)] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    return dict(
        zip(
            airports,
            np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n)),
        )
    )


def compute_shortest_path_costs(
    origin: str, costs: dict[tuple[str, str], float]
) -> dict[str, float]:
    distances, queue = {}, [(0.0, origin)]
    while queue:
        distance, airport = heapq.heappop(queue)
        if airport not in distances:
            distances[airport] = distance
            for (src, dst), cost in costs.items():
                if src == airport:
                    heapq.heappush(queue, (distance + cost, dst))
    return distances


def modularity(routes: list[tuple[str, str]], community: dict[str, str]) -> float:
    degree_sums = collections.Counter(
        community[airport] for route in routes for airport in route
    )
    internal_edges = sum(
        community[origin] == community[dest] for origin, dest in routes
    )
    return internal_edges / len(routes) - sum(
        (count / degree_sums.total()) ** 2 for count in degree_sums.values()
    )


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_pagerank_matches_exact_solution_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    scores = dict(queries.airport_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(
        exact_pagerank(get_valid_routes(table_rows(data_dir, "flights"))), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_on_directed_chain_ending_in_cycle(spark):
    routes = [(f"A{i}", f"A{i + 1}") for i in range(30)] + [
        ("A30", "A27"),
        ("A3", "END"),
    ]
    scores = dict(airport_pagerank(flight_table(spark, flown(routes))).collect())
    assert scores == pytest.approx(exact_pagerank(routes), rel=1e-3)


@pytest.mark.parametrize("tables", ["odd_data", "small_data"])
def test_least_delay_paths_match_dijkstra(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    delays_by_route = collections.defaultdict(list)
    for flight in table_rows(data_dir, "flights"):
        if None not in (flight["origin"], flight["dest"], flight["arr_delay"]):
            delays_by_route[flight["origin"], flight["dest"]].append(
                max(flight["arr_delay"], 0)
            )
    costs = {
        route: statistics.fmean(delays) for route, delays in delays_by_route.items()
    }
    pairs = set(get_valid_routes(table_rows(data_dir, "trip_requests")))

    paths = queries.least_delay_paths(spark, data_dir).collect()
    assert_rows(
        [path[:3] for path in paths],
        [(a, b, compute_shortest_path_costs(a, costs).get(b)) for a, b in pairs],
    )
    for origin, dest, expected_delay, stops in paths:
        if expected_delay is None:
            assert stops is None
        else:
            assert (stops[0], stops[-1], len(stops)) == (origin, dest, len(set(stops)))
            assert sum(
                costs[route] for route in itertools.pairwise(stops)
            ) == pytest.approx(expected_delay)


def test_least_delay_paths_avoid_zero_cost_cycles(spark, as_if_large):
    flights = flight_table(spark, flown(["AB", "BA", "BC", "CB", "CD", "DB"]))
    paths = network.least_delay_paths(flights, trip_requests(spark, "A,,D,", "A,,A,"))
    assert_rows(paths, [("A", "D", 0.0, list("ABCD"))])


def test_fewest_legs_and_connected_components_converge_on_long_chain(spark):
    chain = [f"A{i * 37 % 100:02d}" for i in range(100)]
    flights = flight_table(spark, flown(itertools.pairwise(chain)))
    expected = [
        (chain[start], chain[end], end - start)
        for start, end in itertools.combinations(range(100), 2)
    ]
    assert_rows(network.fewest_legs(flights), expected)
    assert_rows(
        network.carrier_network_components(flights),
        [("C1", airport, "A00", 100) for airport in chain],
    )


def test_community_detection_separates_regions_with_shared_hub(spark):
    regions = [[f"{name}{i}" for i in range(6)] for name in "NSW"]
    routes = [
        route for region in regions for route in itertools.permutations(region, 2)
    ]
    routes += [(airport, "HUB") for region in regions for airport in region] * 2 + [
        ("X1", "X2"),
        ("SELF", "SELF"),
    ]
    airports_by_community = collections.defaultdict(list)
    for row in (
        detect_airport_communities(flight_table(spark, [*flown(routes), {}]))
        .filter("airport != 'HUB'")
        .collect()
    ):
        airports_by_community[row.community].append(row.airport)
    assert sorted(map(sorted, airports_by_community.values())) == [
        *regions,
        ["X1", "X2"],
    ]


def test_communities_exceed_modularity_threshold(spark, medium_data):
    routes = get_valid_routes(table_rows(medium_data, "flights"))
    assignments = queries.airport_communities(spark, medium_data).collect()
    community = {row.airport: row.community for row in assignments}
    assert modularity(routes, community) > 0.25
    degrees = collections.Counter(airport for route in routes for airport in route)
    internal_degrees = collections.Counter(
        node for a, b in routes if community[a] == community[b] for node in (a, b)
    )
    assert_rows(
        assignments,
        [
            (airport, community[airport], n, internal_degrees[airport] / n)
            for airport, n in degrees.items()
        ],
    )
