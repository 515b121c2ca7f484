"""Tests that validate the models against exact solutions, synthetic patterns and held-out flights."""

import collections
import datetime
import json
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from skyledger.jobs import models as jobs
from skyledger.models import anomalies, effects, regression, timetable
from skyledger.plans import models as queries
from skyledger.sources.tables import read_table, table_path
from tests import odd_tables
from tests.helpers import assert_rows, day, flight_table, table_rows

START_DATE = day("2008-04-01")


def load_flights(data_dir: str, *required_cols: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "flights")).dropna(
        subset=list(required_cols)
    )


def summary(output: str) -> dict:
    return json.loads(Path(output, "summary.json").read_text())


@pytest.fixture(scope="module")
def other_future(odd_data, tmp_path_factory) -> str:
    """Write the edge-case dataset with altered delays from START_DATE onward, to detect data leakage."""
    overrides = {"dep_delay": 500.0, "arr_delay": -500.0}
    flights = table_rows(odd_data, "flights")
    flights = [
        (
            row | overrides
            if row["flight_date"] and row["flight_date"] >= START_DATE
            else row
        )
        for row in flights
    ]
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("future"), {"flights": flights}
    )


def test_regression_requires_two_distinct_departure_delays(spark):
    points = {
        "LINE": [(0.0, 1.0), (2.0, 5.0)],
        "FLAT": [(0.0, 0.1), (1.0, 0.1), (7.0, 0.1)],
        "ONE": [(0.1, 3.0)] * 3,
    }
    flights = [
        {"carrier": name, "dep_delay": x, "arr_delay": y}
        for name in points
        for x, y in points[name]
    ]
    assert_rows(
        regression.delay_carryover_regression(flight_table(spark, flights)),
        [
            ("LINE", 2, 2.0, 1.0, 1.0),
            ("FLAT", 3, 0.0, 0.1, None),
            ("ONE", 3, None, None, None),
        ],
    )


@pytest.mark.parametrize("tables", ["odd_data", "medium_data", "small_data"])
def test_effects_match_closed_form_ridge_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    flights = load_flights(data_dir, *effects.FACTORS, "arr_delay")
    design = pd.get_dummies(flights[list(effects.FACTORS)], prefix_sep="=", dtype=float)
    centred_delays = flights.arr_delay - flights.arr_delay.mean()
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centred_delays
    )
    fitted = effects.fit_delay_effects(read_table(spark, data_dir, "flights")).collect()
    assert {
        f"{row.factor}={row.code}": (row.flights, row.effect) for row in fitted
    } == {
        term: (design[term].sum(), pytest.approx(effect, abs=0.005))
        for term, effect in zip(design, expected)
    }


def test_effects_stay_accurate_with_more_than_4096_features(spark, as_if_large):
    rng = np.random.default_rng(5)
    codes = {
        name: rng.integers(count, size=30_000)
        for name, count in zip(effects.FACTORS, (20, 2500, 2500))
    }
    codes["origin"][::3] = 0
    flights = (
        pd.DataFrame(codes)
        .astype(str)
        .assign(arr_delay=sum(codes.values()) % 40 + rng.normal(0, 20, 30_000))
    )
    fitted = (
        effects.fit_delay_effects(spark.createDataFrame(flights))
        .toPandas()
        .set_index(["factor", "code"])
        .effect
    )
    residuals = (
        flights.arr_delay
        - flights.arr_delay.mean()
        - sum(flights[name].map(fitted[name]) for name in codes)
    )
    gradient = pd.concat(
        residuals.groupby(flights[name]).sum() - 10 * fitted[name] for name in codes
    )
    assert len(fitted) > 4096 and np.linalg.norm(gradient) / 10 < 0.005


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_airports_are_assigned_to_nearest_centroid(request, spark, output, tables):
    data_dir = request.getfixturevalue(tables)
    flights = load_flights(data_dir, "origin", "day_of_week", "dep_delay")
    profiles = flights.pivot_table("dep_delay", "origin", "day_of_week").dropna()
    assignments = jobs.airport_delay_clusters(
        spark, table_path(data_dir, "flights"), output
    ).toPandas()
    assignments = assignments.set_index("origin").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert list(assignments.flights) == list(
        flights.origin.value_counts()[assignments.index]
    )
    centroids = profiles.groupby(assignments.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(assignments.cluster) == list(distances.argmin(axis=1))
    assert assignments.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    saved_centroids = [
        row.centre
        for row in spark.read.parquet(f"{output}/centres").orderBy("cluster").collect()
    ]
    assert np.array(saved_centroids) == pytest.approx(centroids.to_numpy())


def test_cluster_count_is_capped_at_distinct_profile_count(spark, tmp_path):
    delays = {"A": 0.1, "B": 0.1, "C": 0.1, "D": 30.0}
    flights = [
        {"origin": origin, "day_of_week": dow, "dep_delay": delay}
        for origin, delay in delays.items()
        for dow in range(1, 8)
    ]
    flights.append({"origin": "MONDAYS", "day_of_week": 1, "dep_delay": 5.0})
    assignments = queries.airport_delay_clusters(
        spark, odd_tables.write_data_dir(tmp_path, {"flights": flights})
    )
    assert_rows(
        assignments,
        [("A", 7, 0, 0.0), ("B", 7, 0, 0.0), ("C", 7, 0, 0.0), ("D", 7, 1, 0.0)],
    )


def test_weekly_patterns_are_recovered_despite_noisy_small_airports(spark, tmp_path):
    rng = random.Random(4)
    patterns = {"FLAT": [], "MONDAY": [1], "FRIDAY": [5], "WEEKEND": [6, 7]}
    flights = [
        {
            "origin": f"{name}-{i}",
            "day_of_week": dow,
            "dep_delay": 20 * (dow in peak_days) + rng.gauss(0, 5),
        }
        for name, peak_days in patterns.items()
        for i in range(12)
        for dow in [*range(1, 8)] * 20
    ]
    flights += [
        {
            "origin": f"TINY-{peak_day}",
            "day_of_week": dow,
            "dep_delay": 60.0 * (dow == peak_day),
        }
        for peak_day in (2, 3, 4)
        for dow in range(1, 8)
    ]
    assignments = queries.airport_delay_clusters(
        spark, odd_tables.write_data_dir(tmp_path, {"flights": flights})
    ).collect()
    pattern_clusters = {
        (row.origin.split("-")[0], row.cluster)
        for row in assignments
        if row.flights > 7
    }
    assert (
        len(pattern_clusters) == len({cluster for _, cluster in pattern_clusters}) == 4
    )


def test_category_effects_are_separate_unclipped_and_zero_when_unseen(spark, output):
    train_rows = [{"dest": f"D{i}", "arr_delay": 900.0 * (i == 0)} for i in range(3000)]
    timetable.train_delay_model(
        flight_table(spark, train_rows + train_rows[:1] * 2000), output
    )
    test_data = {
        "flight_date": START_DATE,
        "crs_dep_time": 700,
        "carrier": "C1",
        "flight_num": "1",
        "origin": "A",
    }
    test_data = flight_table(
        spark, [test_data | {"dest": f"D{i}"} for i in range(6000)]
    )
    delays = dict(
        timetable.predicted_best_legs(test_data, output)
        .select("dest", "predicted_delay")
        .collect()
    )
    assert delays.pop("D0") > 800
    assert len({round(delay, 6) for delay in delays.values()}) == 2


def test_unseen_category_scores_same_as_null(spark, output):
    train_rows = [
        {"carrier": f"C{i}", "arr_delay": 60.0 * (i % 2)} for i in range(2000)
    ]
    timetable.train_late_arrival_model(flight_table(spark, train_rows), output)
    test_data = flight_table(
        spark, [{}, *({"carrier": f"NEW{i}"} for i in range(2000))]
    )
    assert (
        timetable.score_late_arrivals(test_data, output)
        .select("late_probability")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("start", [START_DATE, day("2008-02-01")], ids=str)
def test_late_arrival_auc_and_calibration_on_held_out_flights(
    spark, medium_data, output, start
):
    scores = jobs.late_arrival_classifier(
        spark, table_path(medium_data, "flights"), start, output
    ).toPandas()
    scored = scores.merge(load_flights(medium_data, "arr_delay"))
    is_late = scored.arr_delay >= 15
    auc = (scored.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.62
    assert scored.late_probability.mean() == pytest.approx(is_late.mean(), abs=0.04)
    assert summary(output)["area_under_roc"] == pytest.approx(auc)


def test_late_arrival_scores_have_no_data_leakage(
    spark, odd_data, other_future, output, tmp_path
):
    flights_path = table_path(odd_data, "flights")
    scores = jobs.late_arrival_classifier(
        spark, flights_path, START_DATE, output
    ).collect()
    flights = load_flights(odd_data, "flight_date")
    assert sorted(row.flight_id for row in scores) == sorted(
        flights[flights.flight_date >= START_DATE].flight_id
    )
    assert all(0 < row.late_probability < 1 for row in scores)
    assert_rows(queries.late_arrival_classifier(spark, other_future), scores)
    model_path = summary(output)["model"]
    assert_rows(
        jobs.late_arrival_classifier(
            spark, flights_path, START_DATE, str(tmp_path / "again"), model=model_path
        ),
        scores,
    )


def test_predicted_legs_beat_mean_candidate_delay_on_held_out_flights(
    spark, large_data
):
    predicted_legs = queries.predicted_best_legs(spark, large_data).toPandas()
    flights = load_flights(
        large_data,
        "flight_date",
        "crs_dep_time",
        "carrier",
        "flight_num",
        "origin",
        "dest",
    )
    candidate_delays = flights.groupby(
        [flights.crs_dep_time <= 1200, "flight_date", "origin", "dest"]
    ).arr_delay
    selected_with_alternatives = flights.flight_id.isin(predicted_legs.flight_id) & (
        candidate_delays.transform("count") > 1
    )
    assert (flights.arr_delay - candidate_delays.transform("mean"))[
        selected_with_alternatives
    ].mean() <= -1


def test_predicted_legs_have_no_data_leakage(
    spark, odd_data, other_future, output, tmp_path
):
    flights_path = table_path(odd_data, "flights")
    candidates = collections.defaultdict(list)
    flights = load_flights(
        odd_data,
        "flight_date",
        "crs_dep_time",
        "carrier",
        "flight_num",
        "origin",
        "dest",
    )
    for row in flights[flights.flight_date >= START_DATE].itertuples():
        slot = "B" if row.crs_dep_time <= 1200 else "A"
        candidates[slot, row.flight_date, row.origin, row.dest].append(row.flight_id)
    predicted_legs = jobs.predicted_best_legs(
        spark, flights_path, START_DATE, output
    ).collect()
    assert {row[:4]: row.candidates for row in predicted_legs} == {
        key: len(ids) for key, ids in candidates.items()
    }
    assert all(
        row.flight_id in candidates[row[:4]] and np.isfinite(row.predicted_delay)
        for row in predicted_legs
    )
    assert_rows(queries.predicted_best_legs(spark, other_future), predicted_legs)
    model_path = summary(output)["model"]
    assert_rows(
        jobs.predicted_best_legs(
            spark, flights_path, START_DATE, str(tmp_path / "again"), model=model_path
        ),
        predicted_legs,
    )


@pytest.mark.parametrize("tables", ["small_data", "medium_data"])
def test_forecast_beats_seasonal_naive_baseline(request, spark, output, tables):
    data_dir = request.getfixturevalue(tables)
    movements = (
        load_flights(data_dir, "flight_date")
        .melt("flight_date", ["origin", "dest"])
        .dropna()
    )
    traffic = collections.Counter(zip(movements.value, movements.flight_date))
    forecasts = jobs.airport_traffic_forecast(
        spark, table_path(data_dir, "flights"), START_DATE, output
    ).collect()
    assert_rows(
        [row[:3] for row in forecasts],
        [
            (
                airport,
                START_DATE + datetime.timedelta(offset),
                traffic[airport, START_DATE + datetime.timedelta(offset % 7 - 7)],
            )
            for airport in {airport for airport, date in traffic if date < START_DATE}
            for offset in range(28)
        ],
    )
    errors = {
        name: sum((row[name] - traffic[row[:2]]) ** 2 for row in forecasts)
        for name in ("forecast", "baseline")
    }
    assert min(row.forecast for row in forecasts) >= 0
    assert errors["forecast"] < errors["baseline"]
    assert {
        name: summary(output)[f"{name}_squared_error"] for name in errors
    } == pytest.approx(errors)


def test_forecast_reproduces_stable_weekly_pattern_and_ignores_future_flights(
    spark, tmp_path
):
    train_dates = [START_DATE - datetime.timedelta(offset) for offset in range(1, 71)]
    flights = [
        {"origin": "A", "flight_date": date}
        for date in train_dates
        for _ in range(date.weekday())
    ]
    flights += [{"origin": "A", "dest": "NEW", "flight_date": START_DATE}] * 50 + [
        {"origin": "UNDATED"}
    ]
    forecasts = queries.airport_traffic_forecast(
        spark, odd_tables.write_data_dir(tmp_path, {"flights": flights})
    )
    forecast_dates = [START_DATE + datetime.timedelta(offset) for offset in range(28)]
    assert_rows(
        forecasts,
        [("A", date, date.weekday(), float(date.weekday())) for date in forecast_dates],
    )


def test_anomaly_detection_controls_for_season_weekday_and_carrier_mix(spark):
    rng = random.Random(3)
    flights = [{}, {"origin": "TINY", "flight_date": START_DATE, "dep_delay": 900.0}]
    anomaly_dates = {day("2007-11-14"), day("2008-01-08")}
    for date in (
        day("2007-11-01") + datetime.timedelta(offset) for offset in range(120)
    ):
        base_delay = (
            15 * (date.month == 12)
            + 12 * (date.weekday() == 4)
            + 35 * (date in anomaly_dates)
        )
        for carrier in rng.choices(
            ["SLOW", "FAST", None], [20 if date.day == 20 else 1, 6, 1], k=25
        ):
            delay = base_delay + 25 * (carrier == "SLOW") + rng.gauss(0, 8)
            flights.append(
                {
                    "origin": "AAA",
                    "flight_date": date,
                    "carrier": carrier,
                    "dep_delay": delay,
                }
            )
    flights.append(
        {
            "origin": "AAA",
            "flight_date": day("2008-02-12"),
            "carrier": "FAST",
            "dep_delay": 1200.0,
        }
    )
    daily_stats = anomalies.detect_delay_anomalies(
        flight_table(spark, flights)
    ).collect()
    assert len(daily_stats) == 121
    assert {row.flight_date for row in daily_stats if row.unusual} == anomaly_dates


def test_detects_delay_spike_at_airport_with_high_baseline_delay(spark):
    rng = random.Random(6)
    dates = [START_DATE + datetime.timedelta(offset) for offset in range(60)]
    flights = [
        {
            "origin": "AAA",
            "flight_date": date,
            "dep_delay": 900.0 if date == dates[17] else rng.gauss(100, 15),
        }
        for date in dates * 20
    ]
    daily_stats = anomalies.detect_delay_anomalies(
        flight_table(spark, flights)
    ).collect()
    assert [(row.flight_date, row.avg_delay) for row in daily_stats if row.unusual] == [
        (dates[17], 900.0)
    ]
    assert all(row.expected_delay == pytest.approx(100, abs=4) for row in daily_stats)
