"""Tests for computing hot keys once and reusing them across joins."""

from unittest import mock

import pytest

from skyledger.operators import pagerank, skew
from skyledger.operators.itineraries import find_itineraries
from skyledger.operators.legs import BEST_LEG_COLUMNS
from tests.helpers import to_multiset, day


def test_hot_keys_are_computed_once_for_both_salted_leg_joins(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SPLIT", 10)
    monkeypatch.setattr(
        skew, "hot_keys", hot_keys_spy := mock.Mock(wraps=skew.hot_keys)
    )
    monkeypatch.setattr(
        skew, "salted_join", salted_join_spy := mock.Mock(wraps=skew.salted_join)
    )
    legs = [
        ("B", day("2008-01-01"), "AAA", "HUB", 900, "XX", "1", 5.0),
        ("A", day("2008-01-03"), "HUB", "BBB", 1500, "XX", "2", -2.0),
    ]
    trip_exprs = (
        "'AAA' AS origin",
        "'HUB' AS stopover",
        "IF(id < 60, 'BBB', NULL) AS dest",
        "date'2008-01-01' flight_date",
    )
    requests = spark.range(100).selectExpr("id AS request_id", *trip_exprs)
    itineraries = find_itineraries(
        spark.createDataFrame(legs, BEST_LEG_COLUMNS), requests
    )
    assert to_multiset(itineraries.select("request_id", "total_delay")) == to_multiset(
        (n, 3.0 if n < 60 else None) for n in range(100)
    )
    assert (hot_keys_spy.call_count, salted_join_spy.call_count) == (1, 2)
    assert sorted(
        row["_splits"] for row in salted_join_spy.call_args.kwargs["hot"].collect()
    ) == [4, 6, 10]


def test_pagerank_is_correct_when_hub_key_is_salted(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(pagerank, "ROWS_PER_SPLIT", 4)
    spokes = [f"S{i}" for i in range(12)]
    routes = [route for spoke in spokes for route in (("HUB", spoke), (spoke, "HUB"))]
    scores = dict(
        pagerank.airport_pagerank(
            spark.createDataFrame(routes, "origin string, dest string")
        ).collect()
    )
    # The hub's score is its share of the teleport probability plus the damped scores of all spokes.
    hub_score = (0.15 / 13 + 0.85) / 1.85
    assert scores == pytest.approx(
        {"HUB": hub_score, **dict.fromkeys(spokes, (1 - hub_score) / 12)}, rel=1e-3
    )
