"""Tests for query tie-breaking, null handling and boundaries, using small synthetic inputs and hand-computed results."""

import datetime
import math

import pytest

from skyledger.plans.catalog import named_queries
from tests import odd_tables
from tests.helpers import assert_rows, day

FIRST = day("2008-01-01")
THIRD = day("2008-01-03")
FIFTH = day("2008-01-05")

# On the 1st, X to Z has a total delay of 3 minutes via either M or N, and W is reachable only via M.
# A 12:00 departure falls in the morning slot.
LEG_LINES = [
    "2008-01-01,1200,C1,1,X,M,5",
    "2008-01-01,0600,C1,2,X,M,9",
    "2008-01-01,0700,C1,3,X,N,-1",
    "2008-01-01,1201,C1,4,X,P,-50",
    "2008-01-03,1201,C1,5,M,Z,-2",
    "2008-01-03,1800,C1,6,M,W,-5",
    "2008-01-03,1800,C1,7,N,Z,4",
    "2008-01-03,1800,C1,8,P,Z,-50",
    "2008-01-05,0700,C1,9,Z,X,10",
    "2008-01-05,0700,C1,10,W,Z,1",
    "2008-01-05,0700,C1,11,X,M,0.25",
    "2008-01-07,1900,C1,12,X,Z,-20",
    "2008-01-07,1900,C1,13,M,Z,-3.5",
    "2008-01-07,1900,C1,14,W,Z,",
]
TRIP_REQUESTS = [
    ("X", "M", "Z", FIRST),
    ("X", None, "Z", FIRST),
    ("X", "N", "W", FIRST),
    ("X", "M", "Z", THIRD),
    (None,) * 4,
]
EXPECTED_TRIP_RESULTS = {
    "best_stopover": [
        (0, 2, "M", 3.0),
        (1, 2, "M", 3.0),
        (2, 1, "M", 0.0),
        (3, 0, None, None),
        (4, 0, None, None),
    ],
    "stopover_closure_impact": [("M", 3, 1, 0.0)],
    # The 2-, 3- and 4-leg trips are X-M-Z, X-M-W-Z and X-M-Z-X-Z; the last visits its origin and destination twice.
    "multi_leg_trips": [
        (0, 2, 3.0),
        (0, 3, 1.0),
        (0, 4, -7.0),
        (1, 2, 3.0),
        (1, 3, 1.0),
        (1, 4, -7.0),
        (2, 2, 0.0),
    ],
    "stopover_trip_summary": [
        ("M", FIRST, 2, 1, 0.0, 1.5),
        ("N", FIRST, 1, 0, 3.0, 3.0),
        ("X", FIFTH, 1, 1, -10.0, -10.0),
        ("M", FIFTH, 1, 1, -3.25, -3.25),
    ],
    # The mean of 3 and -3.25 is -0.125, which becomes -0.12 because ties round toward positive infinity.
    "trip_reliability": [
        ("X", "M", "Z", 2, 2, -0.12, 3.0),
        ("X", "N", "W", 1, 0, None, None),
    ],
    "unmet_trip_demand": [
        ("X", "M", "B", 2, 1, 1, True),
        ("M", "Z", "A", 2, 1, 1, True),
        ("N", "W", "A", 1, 1, 1, False),
    ],
}


def lines(*raw_lines: str) -> list[dict]:
    return [{"source_file": "2008-01/a.csv", "line": line} for line in raw_lines]


def messages(*payloads: str | None) -> list[dict]:
    return [
        {"message_id": message_id, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]


def flights(columns: str, *rows: tuple) -> list[dict]:
    return [
        {"flight_id": flight_id, **dict(zip(columns.split(), row))}
        for flight_id, row in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, odd_tables.write_data_dir(tmp_path, tables)
    )


@pytest.mark.parametrize("name", EXPECTED_TRIP_RESULTS)
def test_trip_searches(run, name):
    columns = ("origin", "stopover", "dest", "flight_date")
    requests = [
        {"request_id": request_id, **dict(zip(columns, trip))}
        for request_id, trip in enumerate(TRIP_REQUESTS)
    ]
    assert_rows(
        run(name, leg_lines=lines(*LEG_LINES, *LEG_LINES), trip_requests=requests),
        EXPECTED_TRIP_RESULTS[name],
    )


def test_backup_legs_deduplicates_and_sorts_flight_numbers_as_strings(run):
    legs = [
        "0700,C1,9,A,B,2",
        "700,C1,9,A,B,2.00",
        "0700,C1,10,A,B,2",
        "0800,C1,1,A,B,3.5",
        "0900,C1,2,A,B,3.5",
    ]
    result_df = run(
        "backup_legs", leg_lines=lines(*(f"2008-01-01,{leg}" for leg in legs))
    )
    assert_rows(
        result_df.select("rank", "flight_num", "extra_delay"),
        [(1, "10", 0.0), (2, "9", 0.0), (3, "1", 1.5)],
    )


def test_reconciliation_compares_decoded_values(run):
    batch_legs = ["0700,C1,7,A,SAME,1.00", "0700,C1,7,A,OTHER,1", "0700,C1,7,A,BATCH,1"]
    stream_legs = [
        "700,C1,7,A,SAME,1",
        "0700,C1,007,A,OTHER,1",
        "0700,C1,7,A,BATCH,",
        "0700,C1,7,A,STREAM,1",
    ]
    batch_legs, stream_legs = (
        [f"2008-01-01,{leg}" for leg in legs] for legs in (batch_legs, stream_legs)
    )
    result_df = run(
        "best_legs_reconciliation",
        leg_lines=lines(*batch_legs),
        leg_messages=messages(*stream_legs),
    )
    assert_rows(
        result_df.select("dest", "status", "batch_flight_num", "stream_flight_num"),
        [
            ("OTHER", "different", "7", "007"),
            ("BATCH", "batch_only", "7", None),
            ("STREAM", "stream_only", None, "7"),
        ],
    )


def test_peer_comparison_counts_only_strict_wins_and_excludes_flights_without_peers(
    run,
):
    delays = [
        ("C1", FIRST, 0.0),
        ("C1", FIRST, 4.0),
        ("C2", FIRST, 4.0),
        ("C3", FIRST, 10.0),
        ("C4", THIRD, 1.0),
    ]
    delays += [("C4", FIRST, None), (None, THIRD, 5.0)]
    flight_rows = flights(
        "carrier flight_date arr_delay origin dest",
        *((*row, "A", "B") for row in delays),
    )
    assert_rows(
        run("carrier_delay_against_peers", flights=flight_rows),
        [("C1", 2, 2.0, 7.0, 1), ("C2", 1, 4.0, 14 / 3, 0), ("C3", 1, 10.0, 8 / 3, 0)],
    )


def test_rollup_subtotals_average_over_flights_and_exclude_null_keys(run):
    rows = [("A", 0.0), ("A", 2.0), ("B", 10.0), (None, 500.0)]
    flight_rows = flights(
        "origin arr_delay carrier flight_date", *((*row, "C1", THIRD) for row in rows)
    )
    by_origin = [("A", 2, 1.0), ("B", 1, 10.0), (None, 3, 4.0)]
    expected = [
        (month, carrier, *row)
        for month in (FIRST, None)
        for carrier in ("C1", None)
        for row in by_origin
    ]
    assert_rows(run("delay_rollup", flights=flight_rows), expected)


def test_departure_hours_are_ranked_by_rounded_mean_delay(run):
    rows = [
        (2, 45, 1.0),
        (1, 2400, 1.004),
        (1, 100, 0.0),
        (1, 159, 2.0),
        (7, 2359, -1.0),
        (None, 700, -9.0),
    ]
    flight_rows = flights(
        "day_of_week crs_dep_time dep_delay origin", *((*row, "A") for row in rows)
    )
    assert_rows(
        run("departure_hour_profile", flights=flight_rows),
        [
            ("A", 7, 23, 1, -1.0, 1),
            ("A", 1, 1, 2, 1.0, 2),
            ("A", 1, 24, 1, 1.0, 3),
            ("A", 2, 0, 1, 1.0, 4),
        ],
    )


def test_delay_propagation_regresses_outbound_on_inbound_delay(run):
    inbound = [(FIRST, 1200, None, "H", None, delay) for delay in (0.0, 20.0)] + [
        (THIRD, 700, None, "H", None, 30.0)
    ]
    outbound = [
        (date, 1201, "H", None, delay, None)
        for date, delay in [(FIRST, 6.0), (THIRD, 16.0), (FIFTH, 99.0)]
    ]
    flight_rows = flights(
        "flight_date crs_dep_time origin dest dep_delay arr_delay", *inbound, *outbound
    )
    assert_rows(
        run("delay_propagation", flights=flight_rows), [("H", 2, 0.5, 1.0, 1.0)]
    )


def test_fifteen_minute_delay_is_late_and_cancellation_is_not_on_time(run):
    flight_rows = flights(
        "arr_delay carrier flight_date",
        *((delay, "C1", THIRD) for delay in (14.99, 15.0, None, -3.0)),
    )
    assert_rows(
        run("carrier_on_time_performance", flights=flight_rows),
        [("C1", FIRST, 4, 2, 1, 1, 0.5)],
    )


def test_late_arriving_message_is_aggregated_by_flight_date(run):
    events = [(FIRST, 1), (FIFTH, "NaN"), ("", 7), (FIRST, ""), (FIRST, 2)]
    payloads = [f"{date},,,,A,,{delay}," for date, delay in events]
    result_df = run("stream_daily_airport_delay", delay_messages=messages(*payloads))
    assert_rows(result_df, [("A", FIRST, 3, 1, 1.5), ("A", FIFTH, 1, 1, None)])


@pytest.mark.parametrize(
    "name, ranked, delay, group",
    [
        ("top_carriers", "carrier", "arr_delay", {}),
        ("top_carriers_per_airport", "carrier", "dep_delay", {"origin": "A"}),
        (
            "top_carriers_per_route",
            "carrier",
            "arr_delay",
            {"origin": "A", "dest": "B"},
        ),
        ("top_destinations_per_airport", "dest", "dep_delay", {"origin": "A"}),
    ],
)
def test_top_k_breaks_rounded_mean_ties_by_code_and_limits_to_ten(
    run, name, ranked, delay, group
):
    rows = [("z", -1.0), ("z", 0.75), ("z", None), (None, -99.0), ("a", 0.996)]
    rows += [(code, 1.004) for code in "KJIHGFEDCB"]
    flight_rows = [row | group for row in flights(f"{ranked} {delay}", *rows)]
    expected = [
        ("z", 1, 2, -0.12),
        *((code, rank, 1, 1.0) for rank, code in enumerate("BCDEFGHIJ", 2)),
    ]
    assert_rows(
        run(name, flights=flight_rows), [(*group.values(), *row) for row in expected]
    )


def test_monthly_ranks_compare_only_consecutive_calendar_months(run):
    december = day("2007-12-01")
    march = day("2008-03-01")
    rows = [
        (day("2007-12-31"), "B", "A"),
        (FIRST, "B", "B"),
        (THIRD, None, "A"),
        (march, "A", None),
        (None, "A", "A"),
    ]
    assert_rows(
        run("monthly_airport_ranks", flights=flights("flight_date origin dest", *rows)),
        [
            (december, "A", 1, 1, None, None),
            (december, "B", 1, 2, None, None),
            (FIRST, "B", 2, 1, 1, 2),
            (FIRST, "A", 1, 2, 1, 1),
            (march, "A", 1, 1, None, None),
        ],
    )


def test_scorecard_returns_zero_counts_and_null_means_for_missing_data(run):
    rows = [
        ("A", "B", "C1", 1.0, None),
        ("A", "B", "C1", 2.0, None),
        ("A", None, None, None, 9.0),
    ]
    flight_rows = flights(
        "origin dest carrier dep_delay arr_delay", *rows, (None, "A", "C2", 50.0, -4.0)
    )
    assert_rows(
        run("airport_scorecard", flights=flight_rows),
        [("A", 3, 1, 1, 1, 1.5, -4.0), ("B", 0, 2, 0, 0, None, None)],
    )


def test_exponential_model_fits_exactly_when_traffic_halves_per_rank(run):
    result_df = run(
        "popularity_distribution_fit",
        flights=flights("origin", *zip("AAAABBC"), (None,)),
    )
    assert_rows(
        result_df.filter("model = 'exponential'"),
        [("exponential", 3, -math.log(2), math.log(8), 1.0)],
    )
    assert result_df.filter("model = 'power_law'").first().r_squared == pytest.approx(
        0.97765, abs=1e-5
    )


def test_validation_report_counts_each_line_once_per_field(run):
    raw_lines = [
        "2008-02-30,7:05,C1,1, ,B,",
        "2008-02-29,2400,C1,1,,B,1e3",
        "2008-02-29,0700,C1,1,A,B,1,",
        "",
    ]
    report_rows = run(
        "input_validation_report",
        leg_lines=lines(*raw_lines),
        route_messages=messages(None),
    ).collect()
    counts = {row[:2]: row[2:] for row in report_rows}
    assert len(counts) == 35 and counts["flight_lines", "origin"] == (0, 0, 0, 0)
    assert counts["route_messages", "dest"] == (1, 0, 0, 0)
    assert [
        counts["leg_lines", field]
        for field in ("flight_date", "crs_dep_time", "origin", "arr_delay")
    ] == [
        (2, 0, 1, 1),
        (2, 0, 1, 1),
        (2, 1, 0, 1),
        (2, 1, 1, 0),
    ]


def test_outage_requires_eight_consecutive_empty_hourly_buckets(run):
    day_times = ["01T15:00", "01T23:59", "02T08:00", "02T08:59"]
    timestamps = [
        datetime.datetime.fromisoformat(f"2008-01-{day_time}Z")
        for day_time in day_times
    ]
    message_rows = [
        {"message_id": message_id, "published_at": ts}
        for message_id, ts in enumerate(timestamps)
    ]
    assert_rows(
        run("topic_outages", leg_messages=message_rows),
        [("leg_messages", day("2008-01-02"), 0, 8, 2)],
    )
