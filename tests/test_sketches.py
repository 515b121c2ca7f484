"""Tests that sketch-based estimates stay within their error bounds."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.models import approx_distinct_services
from skyledger.operators import sketches
from skyledger.plans import common_sql, delays, traffic
from tests.helpers import day, run_sql


def assert_quantiles(
    estimates_df,
    values_by_key: dict[str, list[float]],
    quantiles: list[float],
    rank_error: float,
) -> None:
    rows = estimates_df.collect()
    assert {row[0]: row.flights for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for key, count, *estimates in rows:
        values = sorted(values_by_key[key])
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            low = math.floor((quantile - rank_error) * count)
            high = math.ceil((quantile + rank_error) * count)
            assert values[max(low, 1) - 1] <= estimate <= values[min(high, count) - 1]


def assert_heavy_hitter_routes(
    result_df, exact_counts: collections.Counter, min_share: float
) -> None:
    estimates = {(row.origin, row.dest): row.flights for row in result_df.collect()}
    total_messages = exact_counts.total()
    assert {
        route
        for route, count in exact_counts.items()
        if count >= min_share * total_messages
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert exact_counts[route] >= min_share / 2 * total_messages
        assert abs(estimate - exact_counts[route]) <= min_share / 4 * total_messages


def collect_values_by_key(
    data_dir: str, table: str, key_col: str, value_col: str
) -> dict[str, list[float]]:
    not_null = common_sql.all_not_null(f"{key_col}, {value_col}")
    return dict(
        run_sql(
            data_dir,
            f"SELECT {key_col}, list({value_col}) FROM {table} WHERE {not_null} GROUP BY ALL",
        ).fetchall()
    )


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_departure_delay_quantiles(spark, data_dir):
    values = collect_values_by_key(data_dir, "flights", "origin", "dep_delay")
    assert_quantiles(
        delays.approx_delay_quantiles(spark, data_dir), values, [0.5, 0.9, 0.99], 0.005
    )


def test_streaming_arrival_delay_quantiles(spark, data_dir):
    values = collect_values_by_key(
        data_dir, common_sql.decoded("delay_messages"), "carrier", "arr_delay"
    )
    assert_quantiles(
        delays.stream_approx_delay_quantiles(spark, data_dir), values, [0.5, 0.95], 0.01
    )


def test_quantiles_of_single_large_sorted_group(spark):
    flights_df = spark.range(300_000, numPartitions=16).withColumns(
        {"origin": F.lit("HUB"), "delay": F.col("id") / 8}
    )
    estimates_df = sketches.delay_quantiles(flights_df, "origin", "delay", (50, 99))
    assert_quantiles(
        estimates_df, {"HUB": [i / 8 for i in range(300_000)]}, [0.5, 0.99], 0.005
    )


def test_approx_distinct_services(spark, data_dir):
    not_null = common_sql.all_not_null("flight_date, origin, dest, carrier, flight_num")
    exact_sql = f"""
        WITH flown AS (
            SELECT DISTINCT origin, {common_sql.MONTH_START} AS month_start, (carrier, flight_num, dest) AS service
            FROM flights WHERE {not_null})
        SELECT m.origin, m.month_start, count(*) FILTER (f.month_start = m.month_start), count(DISTINCT service)
        FROM (SELECT DISTINCT origin, month_start FROM flown) m
        JOIN flown f ON f.origin = m.origin AND f.month_start <= m.month_start GROUP BY ALL"""
    estimates = {
        row[:2]: row[2:]
        for row in traffic.approx_distinct_services(spark, data_dir).collect()
    }
    exact_counts = run_sql(data_dir, exact_sql).fetchall()
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    }


def test_stored_sketches_estimate_arbitrary_month_range(spark, tmp_path, output):
    month_offset = (F.col("id") / 50_000).cast("int")
    spark.range(200_000).select(
        F.add_months(F.lit(day("2008-01-15")), month_offset).alias("flight_date"),
        (F.col("id") - month_offset * 40_000).cast("string").alias("flight_num"),
        *(F.lit("X").alias(name) for name in ("origin", "dest", "carrier")),
    ).write.parquet(str(tmp_path / "flights"))
    approx_distinct_services(spark, str(tmp_path / "flights"), output)
    estimate_df = sketches.estimate_services_between(
        spark.read.parquet(f"{output}/sketches"), day("2008-02-20"), day("2008-03-01")
    )
    assert estimate_df.first().services == pytest.approx(60_000, rel=0.05)


def test_approx_busiest_routes(spark, data_dir):
    routes_sql = f"SELECT origin, dest FROM {common_sql.decoded('route_messages')} WHERE {common_sql.all_not_null('origin, dest')}"
    exact_counts = collections.Counter(run_sql(data_dir, routes_sql).fetchall())
    assert_heavy_hitter_routes(
        traffic.stream_approx_busiest_routes(spark, data_dir), exact_counts, 0.002
    )


def test_route_summary_size_is_bounded_with_many_rare_routes(spark):
    rng = random.Random(1)
    exact_counts = collections.Counter()
    summary_df = None
    for batch_id in range(4):
        routes = [("RARE", str(rng.randrange(400))) for _ in range(800)] + [
            ("STEADY", "X")
        ] * 110
        routes += [("BURST", str(batch_id))] * (600 if batch_id == 0 else 30)
        exact_counts.update(routes)
        messages_df = spark.createDataFrame(routes, "origin string, dest string")
        summary_df = spark.createDataFrame(
            sketches.count_frequent_routes(messages_df, summary_df, 50).toArrow()
        )
        assert summary_df.count() <= 50
    assert_heavy_hitter_routes(
        sketches.frequent_routes(summary_df, 0.1), exact_counts, 0.1
    )
