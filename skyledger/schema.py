"""The flight record schema and the positional layouts of its text formats."""

from collections.abc import Iterable

Layout = tuple[str, ...]

FIELD_TYPES = {
    "flight_date": "date",
    "day_of_week": "int",
    "crs_dep_time": "int",
    "carrier_alt": "string",
    "carrier": "string",
    "flight_num": "string",
    "origin": "string",
    "dest": "string",
    "dep_delay": "double",
    "arr_delay": "double",
}

# Column headers of the CSV files in the published on-time archives.
ARCHIVE_HEADERS = {
    "flight_date": "FlightDate",
    "day_of_week": "DayOfWeek",
    "crs_dep_time": "CRSDepTime",
    "carrier": "UniqueCarrier",
    "flight_num": "FlightNum",
    "origin": "Origin",
    "dest": "Dest",
    "dep_delay": "DepDelay",
    "arr_delay": "ArrDelay",
}

FLIGHT_FIELDS: Layout = tuple(ARCHIVE_HEADERS)

# Field order of the headerless extracts and message payloads.
ROUTE_LAYOUT: Layout = ("origin", "dest")
LEG_LAYOUT: Layout = (
    "flight_date",
    "crs_dep_time",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "arr_delay",
)
DELAY_LAYOUT: Layout = (
    "flight_date",
    "day_of_week",
    "crs_dep_time",
    "carrier",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
)
WIDE_LAYOUT: Layout = (
    "flight_date",
    "day_of_week",
    "crs_dep_time",
    "carrier_alt",
    "carrier",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
)


def typed_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema string for the given decoded flight fields."""
    return ", ".join(f"{field} {FIELD_TYPES[field]}" for field in fields)
