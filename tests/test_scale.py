"""Scalability tests: balanced partitions, efficient query plans and no node-local state."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger import scratch, session, storage
from skyledger.operators import itineraries, profiles, trip_search
from skyledger.operators.legs import best_legs
from skyledger.operators.ranking import rank_all
from skyledger.operators.skew import skew_join
from skyledger.plans import delays, traffic, trips
from skyledger.session import session_settings
from skyledger.sources.tables import read_table
from tests.helpers import to_multiset, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with a skewed join key: a third have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 500)
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def other(spark):
    return spark.range(600).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, as_if_large, skewed, other, how
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined = skew_join(
            skewed, other, ["key"], how, spread_by=["id"], rows_per_split=200
        )
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        skewed.join(other, "key", how)
    )
    assert max(to_multiset(row[-1:] for row in rows).values()) < len(rows) / 8


def test_skew_join_salts_all_hot_keys_when_there_are_over_1000(spark, as_if_large):
    inbound = spark.range(1200 * 200).selectExpr("id", "id % 1200 AS hub_day")
    outbound = spark.range(1200).toDF("hub_day")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined = skew_join(
            inbound,
            outbound,
            ["hub_day"],
            spread_by=["id"],
            rows_per_split=20,
            pairwise=True,
        )
        split_sizes = (
            joined.withColumn("task", F.spark_partition_id())
            .groupBy("hub_day", "task")
            .count()
            .toPandas()
        )
    partition_sizes = split_sizes.groupby("task")["count"].sum()
    assert (
        partition_sizes.sum() == 1200 * 200
        and partition_sizes.max() < 1.25 * partition_sizes.mean()
        and split_sizes["count"].max() < 150
    )


def test_skew_join_broadcasts_small_table(skewed, other):
    plan = physical_plan(skew_join(skewed, other, ["key"], "left", spread_by=["id"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("within", [[], ["half"]])
def test_rank_all_matches_row_number_across_partitions(as_if_large, skewed, within):
    df = skewed.withColumn("half", F.col("id") % 2)
    order_by = [F.desc("key"), "id"]
    expected = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert to_multiset(rank_all(df, order_by, within)) == to_multiset(expected)


def test_top_airports_reads_two_columns_and_shuffles_once(spark, small_data):
    plan = physical_plan(traffic.top_airports(spark, small_data))
    assert "ReadSchema: struct<origin:string,dest:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_top_k_pushes_down_filters_and_limits_before_shuffle(spark, small_data):
    plan = physical_plan(delays.top_destinations_per_airport(spark, small_data))
    assert (
        "PushedFilters: [IsNotNull(origin), IsNotNull(dest), IsNotNull(dep_delay)]"
        in plan
    )
    assert "row_number(), 10, Partial" in plan


def test_peer_comparison_scales_partitions_with_input_and_shuffles_before_aggregating(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "_MOST_TASK_BYTES", 100_000)
    columns = [
        "string(id DIV 400) AS origin",
        "string(id DIV 40) AS dest",
        "concat('C', id % 2) AS carrier",
    ]
    columns += [
        "date'2008-01-01' + int(id DIV 4 % 10) AS flight_date",
        "double(id % 4) AS arr_delay",
    ]
    for size in (4_000, 40_000):
        result = profiles.carrier_delay_against_peers(
            spark.range(size).selectExpr(*columns)
        )
        plan = physical_plan(result)
        operators = re.findall(
            r"^\(\d+\) (Exchange|Sort|\w+Aggregate|\w+Join)$", plan, re.MULTILINE
        )
        assert (
            operators[0] == "Exchange"
            and operators.count("Exchange") == 2
            and operators.count("Sort") == 1
        )
        assert re.search(
            rf"hashpartitioning\(origin#\d+, dest#\d+, flight_date#\d+, {size // 1000}\)",
            plan,
        )
        assert to_multiset(result) == to_multiset(
            [("C0", size // 2, 1.0, 2.0, size // 4), ("C1", size // 2, 2.0, 1.0, 0)]
        )


def test_line_is_split_once_regardless_of_filter_count(spark, small_data):
    assert physical_plan(trips.backup_legs(spark, small_data)).count("split(line") == 1


@pytest.mark.parametrize(
    "search",
    [
        itineraries.find_itineraries,
        trip_search.best_stopover,
        trip_search.flexible_date_itineraries,
        trip_search.next_available_itineraries,
        trip_search.trip_reliability,
        trip_search.unmet_trip_demand,
    ],
)
def test_trip_searches_use_only_equi_joins_and_no_python_udfs(
    spark, small_data, as_if_large, search
):
    legs = best_legs(read_table(spark, small_data, "flights"))
    plan = physical_plan(search(legs, read_table(spark, small_data, "trip_requests")))
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow|SinglePartition", plan
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_owned_paths(spark):
    checkpoint = scratch.IterationCheckpoint("loop")
    root = Path(scratch.scratch_root(spark))
    checkpoint.advance(spark.range(3), rows=F.count("*"))
    assert checkpoint.advance(checkpoint.rows.where("id > 0"), rows=F.count("*")) == {
        "rows": 2
    }
    assert root.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert len(list(root.glob("loop-*"))) == 1
    (root / "foreign").mkdir()
    storage.OwnedPaths().release(spark, str(root / "foreign"))
    scratch.clear_scratch(spark)
    assert list(root.iterdir()) == [root / "foreign"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application_1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))
