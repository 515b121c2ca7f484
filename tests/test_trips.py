"""Tests for best-leg selection and trip search against hand-computed expected results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.jobs import trips as jobs
from skyledger.operators import itineraries, trip_search
from skyledger.operators.days import collect_flight_days, filter_by_days
from skyledger.operators.legs import LEG_KEY, best_legs, lookup_leg, lookup_legs
from skyledger.schema import LEG_LAYOUT
from skyledger.sources.tables import read_best_legs
from tests.helpers import (
    assert_rows,
    day,
    decoded,
    physical_plan,
    read_text_lines,
    trip_requests,
    write_file,
)

LINES = [
    "2008-02-28,0800,C1,10,AAA,BBB,5.00",
    "2008-02-28,1200,C2,20,AAA,BBB,-3.00",
    "2008-02-28,1201,C1,30,AAA,BBB,-20.00",
    "2008-02-28,0600,C1,40,AAA,BBB,",
    "2008-03-01,1800,C2,50,BBB,CCC,2.25",
    "2008-03-01,1400,C1,60,BBB,CCC,2.25",
    "2008-03-01,0900,C1,70,BBB,CCC,-30.00",
    "2008-02-29,1400,C1,80,BBB,CCC,-40.00",
    "2008-03-01,2400,C2,90,BBB,AAA,0.00",
]

EXPECTED_REPORT = """\
AAA->BBB->CCC,2008-02-28
Total arrival delay: -0.75
First leg:
  Origin: AAA
  Destination: BBB
  Airline/Flight No: C2 20
  Sched Depart: 1200 2008-02-28
  Arrival Delay: -3.0
Second leg:
  Origin: BBB
  Destination: CCC
  Airline/Flight No: C1 60
  Sched Depart: 1400 2008-03-01
  Arrival Delay: 2.25"""


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    """Run the best-leg job twice and return its output directory."""
    base_dir = tmp_path_factory.mktemp("trips")
    for _ in range(2):
        jobs.best_legs(
            spark,
            write_file(base_dir / "extract" / "a.csv", LINES),
            str(base_dir / "output"),
        )
    return str(base_dir / "output")


@pytest.fixture
def legs(spark, stored):
    return read_best_legs(spark, f"{stored}/table")


def select_best_legs(spark, *lines: str):
    return best_legs(decoded(spark, LEG_LAYOUT, lines))


def test_best_legs_job_is_idempotent_and_report_is_sorted_by_key(stored, legs):
    assert legs.count() == 6
    assert read_text_lines(stored, "report") == [
        f"A,2008-02-28,AAA,BBB\t{LINES[2]}",
        f"A,2008-02-29,BBB,CCC\t{LINES[7]}",
        f"A,2008-03-01,BBB,AAA\t{LINES[8]}",
        f"A,2008-03-01,BBB,CCC\t{LINES[5]}",
        f"B,2008-02-28,AAA,BBB\t{LINES[1]}",
        f"B,2008-03-01,BBB,CCC\t{LINES[6]}",
    ]


def test_each_parquet_file_is_sorted_by_key(stored):
    rows_per_file = [
        pq.read_table(path, columns=list(LEG_KEY)).to_pylist()
        for path in Path(stored).glob("table/*/*.parquet")
    ]
    keys_per_file = [[tuple(row.values()) for row in rows] for rows in rows_per_file]
    assert len(keys_per_file) == 2
    assert keys_per_file == list(map(sorted, keys_per_file))


def test_breaks_ties_by_time_then_carrier_then_flight_number_as_string(spark):
    tied_flights = ["0701,A1,1", "0700,C2,1", "700,C1,999", "0700,C1,1000"]
    best_df = select_best_legs(
        spark, *(f"2008-01-01,{flight},AAA,BBB,1" for flight in tied_flights)
    )
    assert_rows(
        best_df.select("crs_dep_time", "carrier", "flight_num"), [(700, "C1", "1000")]
    )


def test_itinerary_requires_both_legs(spark, legs):
    trips = [
        "AAA,BBB,CCC,2008-02-28",
        "AAA,BBB,AAA,2008-02-28",
        "AAA,BBB,CCC,2008-02-27",
        "AAA,BBB,DDD,2008-02-28",
    ]
    result_df = itineraries.find_itineraries(
        legs, trip_requests(spark, *trips, "AAA,BBB,CCC,")
    )
    assert_rows(
        result_df.select(
            "request_id",
            "second_date",
            "found",
            "total_delay",
            "leg1_flight_num",
            "leg2_flight_num",
        ),
        [
            (1, day("2008-03-01"), True, -0.75, "20", "60"),
            (2, day("2008-03-01"), True, -3.0, "20", "90"),
            (3, day("2008-02-29"), False, None, None, None),
            (4, day("2008-03-01"), False, None, None, None),
            (5, None, False, None, None, None),
        ],
    )


def test_gap_uses_calendar_days_across_dst_transition(spark):
    onward_lines = [f"2008-11-0{date},1300,C1,{date},BBB,CCC,0" for date in (2, 3, 4)]
    legs_df = select_best_legs(spark, "2008-11-01,0700,C1,1,AAA,BBB,0", *onward_lines)
    assert_rows(
        itineraries.two_leg_itineraries(legs_df).select("leg2_flight_num"), [("3",)]
    )
    assert_rows(
        itineraries.two_leg_itineraries(legs_df, gap_days=1).select("leg2_flight_num"),
        [("2",)],
    )


def test_single_trip_report(spark, stored):
    assert (
        jobs.find_trip(spark, f"{stored}/table", "AAA", "BBB", "CCC", day("2008-02-28"))
        == EXPECTED_REPORT
    )
    assert (
        jobs.find_trip(spark, f"{stored}/table", "AAA", "BBB", "ccc", day("2008-02-28"))
        == "No results"
    )


def test_single_lookup_uses_predicate_pushdown(legs):
    leg_df = lookup_leg(legs, "BBB", "CCC", day("2008-03-01"), "A")
    assert [row.flight_num for row in leg_df.collect()] == ["60"]
    plan = physical_plan(leg_df)
    assert re.search(r"PartitionFilters: .*flight_month#\d+ = 2008-03-01", plan)
    for predicate in "flight_date,2008-03-01", "origin,BBB", "dest,CCC", "slot,A":
        assert f"EqualTo({predicate})" in plan


def test_request_dates_prune_partitions_and_push_down_filters(spark, output):
    year_lines = [
        f"2008-{month:02}-{date:02},0700,C1,1,AAA,BBB,0"
        for month in range(1, 13)
        for date in (1, 15, 29)
    ]
    jobs.store_best_legs(decoded(spark, LEG_LAYOUT, year_lines), output)
    week_trips = [f"AAA,BBB,CCC,2008-10-{date}" for date in range(24, 31)]
    days = collect_flight_days(
        trip_requests(spark, *week_trips, "AAA,BBB,CCC,2008-01-15", ",,,"),
        (0, itineraries.GAP_DAYS),
    )
    for month in (2, 3, 4, 5, 6, 7, 8, 9, 12):
        write_file(
            Path(output, f"flight_month=2008-{month:02}-01", "part-unreadable.parquet"),
            b"never to be opened",
        )
    filtered_df = filter_by_days(read_best_legs(spark, output), days)
    assert sorted(str(row.flight_date) for row in filtered_df.collect()) == [
        "2008-01-15",
        "2008-10-29",
        "2008-11-01",
    ]
    assert re.search(
        r"PushedFilters: \[Or\(.*GreaterThanOrEqual\(flight_date,2008-10-24\)",
        physical_plan(filtered_df),
    )


def test_skewed_lookup_key_preserves_row_count_and_spreads_across_partitions(
    spark, legs, as_if_large
):
    hot_key = {
        "origin": "AAA",
        "dest": "BBB",
        "flight_date": day("2008-02-28"),
        "slot": "B",
    }
    lookups_df = spark.range(20_001).withColumns(
        {name: F.lit(value) for name, value in hot_key.items()}
    )
    partition_sizes = [
        row["count"]
        for row in lookup_legs(legs, lookups_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 20_001
    assert max(partition_sizes) < 15_000


def test_flexible_date_search_breaks_ties_by_nearest_then_earliest_date(spark):
    start_days = [7, 9, 11, 14]
    first_legs = [
        f"2008-01-{date:02d},0700,C1,1,AAA,BBB,{-9 if date == 14 else 1}"
        for date in start_days
    ]
    second_legs = [f"2008-01-{date + 2:02d},1900,C1,2,BBB,CCC,1" for date in start_days]
    request_df = trip_requests(spark, "AAA,BBB,CCC,2008-01-10")
    result_df = trip_search.flexible_date_itineraries(
        select_best_legs(spark, *first_legs, *second_legs), request_df
    )
    assert_rows(result_df, [(1, 3, day("2008-01-09"), 2.0)])


def test_next_available_search_finds_onward_flight_years_later(spark):
    delay_by_date = {"2008-01-02": 0, "2011-05-05": 9, "2012-01-01": 0}
    onward_lines = [
        f"{date},1900,C1,2,BBB,CCC,{delay}" for date, delay in delay_by_date.items()
    ]
    legs_df = select_best_legs(spark, "2008-01-01,0700,C1,1,AAA,BBB,1", *onward_lines)
    result_df = trip_search.next_available_itineraries(
        legs_df, trip_requests(spark, "AAA,BBB,CCC,2008-01-01")
    )
    assert_rows(result_df, [(1, True, day("2011-05-05"), 10.0)])
