"""Tests for the column functions that parse, format and round values."""

from collections.abc import Callable

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.formatting import (
    clock_text,
    quote_if_needed,
    shortest_decimal,
    two_decimals,
)
from skyledger.functions.means import round_mean
from skyledger.functions.parsing import parse_field
from skyledger.functions.schedule import departure_hour, departure_slot, weekday_name
from tests.helpers import day


def assert_maps(
    spark, data_type: str, transform: Callable[[Column], Column], expected: dict
) -> None:
    df = spark.createDataFrame(
        [(value,) for value in [*expected, None]], f"value {data_type}"
    )
    assert dict(df.select("value", transform(F.col("value"))).collect()) == {
        **expected,
        None: None,
    }


# The invalid inputs are synthetic.
@pytest.mark.parametrize(
    ("field", "valid", "invalid"),
    [
        (
            "flight_date",
            {"2008-02-29": day("2008-02-29"), "9999-12-31": day("9999-12-31")},
            [
                "2008-02-30",
                "2007-02-29",
                "2008-2-3",
                "2008-02",
                " 2008-02-03",
                "2008-02-03T10:00",
                "0000-01-01",
            ],
        ),
        ("day_of_week", {"1": 1, "7": 7}, ["0", "8", "01", "1.0", "１"]),
        (
            "crs_dep_time",
            {"0700": 700, "5": 5, "2400": 2400, "9999": 9999},
            ["7:05", "00700", "-5", "700\n"],
        ),
        (
            "arr_delay",
            {"-14.00": -14.0, "007": 7.0, "0.125": 0.125},
            ["NaN", "Infinity", "abc", "+5", "5.", ".5", "1e3", "5d", " 5", "9" * 400],
        ),
        ("carrier", {"NA": "NA", " ": " ", "q0 (1)": "q0 (1)", "null": "null"}, []),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(spark, field, valid, invalid):
    assert_maps(
        spark,
        "string",
        lambda col: parse_field(col, field),
        valid | dict.fromkeys(["", *invalid]),
    )


def test_negative_zero_is_parsed_as_zero(spark):
    assert_maps(
        spark,
        "string",
        lambda col: parse_field(col, "dep_delay").cast("string"),
        {"-0.00": "0.0"},
    )


def test_round_mean_rounds_half_toward_positive_infinity(spark):
    assert_maps(
        spark,
        "double",
        round_mean,
        {-0.125: -0.12, 0.125: 0.13, -0.126: -0.13, 1 / 3: 0.33, 1e20: 1e20},
    )


def test_two_decimals_rounds_half_away_from_zero(spark):
    expected = {
        -14.0: "-14.00",
        0.125: "0.13",
        -0.125: "-0.13",
        3.5: "3.50",
        -0.001: "0.00",
        5e9: "5000000000.00",
    }
    assert_maps(
        spark, "double", two_decimals, expected | {1e40: "1" + "0" * 40 + ".00"}
    )


def test_shortest_decimal_avoids_scientific_notation(spark):
    expected = {
        -14.0: "-14.0",
        0.0: "0.0",
        3.25: "3.25",
        0.1 + 0.2: "0.30000000000000004",
    }
    edge_cases = {
        -0.0005: "-0.0005",
        1.25e-7: "0.000000125",
        1e7: "10000000.0",
        12345678.5: "12345678.5",
    }
    assert_maps(spark, "double", shortest_decimal, expected | edge_cases)


def test_times_are_padded_to_four_digits(spark):
    assert_maps(spark, "int", clock_text, {0: "0000", 45: "0045", 2400: "2400"})


def test_noon_is_in_the_morning_slot(spark):
    assert_maps(spark, "int", departure_slot, {0: "B", 1200: "B", 1201: "A", 2400: "A"})


def test_departure_hour_maps_2400_to_24(spark):
    assert_maps(spark, "int", departure_hour, {45: 0, 1259: 12, 2400: 24})


def test_weekdays_start_on_monday(spark):
    assert_maps(
        spark,
        "int",
        weekday_name,
        {1: "Monday", 7: "Sunday", 0: None, 8: None, -1: None},
    )


def test_quotes_only_values_containing_delimiter_or_newline(spark):
    assert_maps(
        spark,
        "string",
        quote_if_needed,
        {'a"b': 'a"b', 'a,"b': '"a,""b"', "a\nb": '"a\nb"'},
    )
