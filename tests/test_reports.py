"""Tests that check the traffic and mean-delay reports against hand-calculated results."""

import json
from pathlib import Path

import pytest

from skyledger.jobs import traffic as traffic_jobs
from skyledger.jobs.delays import delay_tables_refresh, mean_delay_report
from skyledger.operators import delays, profiles, services, traffic
from skyledger.schema import WIDE_LAYOUT
from tests.helpers import (
    assert_rows,
    day,
    decoded,
    flight_table,
    read_text_lines,
    write_file,
)

LINES = [
    "2008-03-03,1,0700,X1,C1,AAA,BBB,-1.00,4.00",
    "2008-03-03,1,0900,X1,C1,AAA,BBB,0.75,-4.25",
    "2008-03-04,2,1300,X2,C2,AAA,CCC,10.00,",
    "2008-03-09,7,1500,X2,C2,BBB,AAA,,7.00",
    "2008-03-09,7,1600,X2,,BBB,CCC,3.00,1.00",
    "2008-03-05,3,1700,X1,C1,,CCC,5.00,2.00",
]

# Report name -> (dropped line count, output lines).
EXPECTED_REPORTS = {
    "carrier_arrival_delay": (2, ["C1\t0.58", "C2\t7.0"]),
    "weekday_arrival_delay": (1, ["Monday\t-0.12", "Wednesday\t2.0", "Sunday\t4.0"]),
    "origin_carrier_departure_delay": (3, ["AAA,C1\t-0.12", "AAA,C2\t10.0"]),
    "route_departure_delay": (2, ["AAA,BBB\t-0.12", "AAA,CCC\t10.0", "BBB,CCC\t3.0"]),
    "route_arrival_delay": (2, ["AAA,BBB\t-0.12", "BBB,AAA\t7.0", "BBB,CCC\t1.0"]),
    "route_carrier_arrival_delay": (3, ["AAA,BBB,C1\t-0.12", "BBB,AAA,C2\t7.0"]),
}


@pytest.fixture
def extract(tmp_path) -> str:
    return write_file(tmp_path / "extract" / "a.csv", LINES)


def read_report_output(output_dir: Path) -> tuple[int, list[str]]:
    return json.loads((output_dir / "summary.json").read_text())[
        "dropped_lines"
    ], read_text_lines(output_dir, "report")


def test_refresh_writes_all_six_reports(spark, extract, output):
    delay_tables_refresh(spark, extract, output)
    assert {
        name: read_report_output(Path(output, name)) for name in EXPECTED_REPORTS
    } == EXPECTED_REPORTS


def test_report_rerun_is_idempotent_and_writes_mirror(spark, extract, output, tmp_path):
    report = delays.ROUTE_CARRIER_ARRIVAL
    mirror_path = str(tmp_path / "mirror")
    mean_delay_report(spark, extract, output, report=report)
    means = mean_delay_report(
        spark, extract, output, report=report, mirror=f"{mirror_path}?format=orc"
    )
    assert_rows(means, [("AAA", "BBB", "C1", -0.12), ("BBB", "AAA", "C2", 7.0)])
    assert_rows(spark.read.orc(mirror_path), means)
    assert read_report_output(Path(output)) == EXPECTED_REPORTS[report.name]


def test_blank_line_is_rejected_by_every_report(spark):
    counts = delays.rejected_row_counts(decoded(spark, WIDE_LAYOUT, [*LINES, ""]))
    assert_rows(
        counts, [(name, dropped + 1) for name, (dropped, _) in EXPECTED_REPORTS.items()]
    )


def test_traffic_report_is_sorted_by_airport(spark, extract, output):
    traffic_jobs.airport_traffic(spark, extract, output)
    assert read_text_lines(output, "report") == ["AAA\t4", "BBB\t4", "CCC\t3"]


def test_origin_and_dest_are_counted_independently(spark, tmp_path, output):
    routes_path = write_file(
        tmp_path / "routes" / "a.csv", ["b,b", "B,", ",A", ",", "A", "B,A,C"]
    )
    traffic_jobs.route_extract_traffic(spark, routes_path, output)
    assert read_text_lines(output, "report") == ["A\t1", "B\t1", "b\t2"]


def test_popularity_keeps_ties_and_top_k_truncates_them(spark, tmp_path, output):
    flights = flight_table(
        spark, [{"origin": "Z", "dest": dest} for dest in ["a", "B", "A", None]]
    )
    flights.write.parquet(str(tmp_path / "flights"))
    traffic_jobs.airport_popularity(spark, str(tmp_path / "flights"), output)
    assert read_text_lines(output, "report") == ["Z\t4", "A\t1", "B\t1", "a\t1"]
    assert_rows(traffic.top_airports(flights, k=2), [(1, "Z", 4), (2, "A", 1)])


def test_rolling_window_spans_calendar_days_not_rows(spark):
    delay_by_date = {"2008-01-01": 30.0, "2008-01-28": 10.0, "2008-01-29": 2.0}
    route = {"origin": "A", "dest": "B"}
    flights = flight_table(
        spark,
        [
            route | {"flight_date": day(date), "arr_delay": delay}
            for date, delay in delay_by_date.items()
        ],
    )
    rolling_delays = profiles.rolling_route_delay(flights).drop(
        "origin", "dest", "flight_date"
    )
    assert_rows(rolling_delays, [(1, 30.0, 30.0), (2, 20.0, 20.0), (2, 6.0, 14.0)])


def test_disruption_streak_ends_on_missing_day_or_delay_below_threshold(spark):
    delay_by_date = {
        "2008-02-28": 15.0,
        "2008-02-29": 45.0,
        "2008-03-02": 20.0,
        "2008-03-03": 14.999,
        "2008-03-04": 16.0,
    }
    flights = [
        {"origin": "A", "flight_date": day(date), "dep_delay": delay}
        for date, delay in delay_by_date.items()
    ]
    assert_rows(
        profiles.find_disruption_streaks(flight_table(spark, flights)).drop("origin"),
        [
            (day("2008-02-28"), day("2008-02-29"), 2, 30.0),
            (day("2008-03-02"), day("2008-03-02"), 1, 20.0),
            (day("2008-03-04"), day("2008-03-04"), 1, 16.0),
        ],
    )


def test_percentiles_are_exact_for_sub_minute_delays(spark):
    flights = flight_table(
        spark,
        [{"origin": "A", "dest": "B", "arr_delay": i / 100 - 1} for i in range(1, 201)],
    )
    assert_rows(
        profiles.route_delay_percentiles(flights),
        [("A", "B", 200, 0.0, 0.8, 0.98, 1.0)],
    )


def test_chronic_delay_streak_resets_on_reliable_low_volume_or_missing_month(spark):
    service = {"carrier": "C1", "flight_num": "1", "origin": "A", "dest": "B"}
    chronic = [31.0, None]
    delays_by_month = {
        1: chronic,
        2: chronic,
        3: [31.0, 30.0],
        4: chronic,
        5: [99.0],
        6: chronic,
        8: chronic,
    }
    flights = [
        service | {"flight_date": day(f"2008-0{month}-15"), "arr_delay": delay}
        for month, arr_delays in delays_by_month.items()
        for delay in arr_delays
    ]
    monthly_stats = services.service_reliability(
        flight_table(spark, flights), min_flights=2
    ).orderBy("month_start")
    assert [row.chronic_months for row in monthly_stats.collect()] == [
        1,
        2,
        0,
        1,
        0,
        1,
        1,
    ]


def test_date_range_boundaries_are_not_reported_as_route_changes(spark):
    months_by_dest = {"ALWAYS": [1, 2, 3, 4], "PAUSED": [1, 4], "BRIEF": [2]}
    flights = [
        {
            "carrier": "C1",
            "origin": "A",
            "dest": dest,
            "flight_date": day(f"2008-0{month}-15"),
        }
        for dest, months in months_by_dest.items()
        for month in months
    ]
    changes = services.route_service_changes(flight_table(spark, flights)).collect()
    assert sorted((row.dest, row.month_start.month, row.change) for row in changes) == [
        ("BRIEF", 2, "opened"),
        ("BRIEF", 3, "dropped"),
        ("PAUSED", 2, "dropped"),
        ("PAUSED", 4, "resumed"),
    ]


def test_route_openings_distinguish_one_off_flights_from_regular_service(spark):
    dates_by_dest = {
        "EDGES": ["01-01", "03-31"],
        "ONCE": ["02-15"],
        "WEEKLY": ["03-03", "03-10", "03-17", "03-24"],
    }
    flights = [
        {
            "carrier": "C1",
            "origin": "A",
            "dest": dest,
            "flight_date": day(f"2008-{date}"),
        }
        for dest, dates in dates_by_dest.items()
        for date in dates
    ]
    changes = services.route_service_changes(flight_table(spark, flights)).filter(
        "change = 'opened'"
    )
    assert_rows(
        changes.select("dest", "flights", "regular"),
        [("ONCE", 1, False), ("WEEKLY", 4, True)],
    )
