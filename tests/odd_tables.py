"""Generate a small test dataset made up mostly of edge cases.

All data is synthetic, including the malformed lines and corrupt archives. The data is skewed: a third of the
flights share one route and date, and a third of the requests are for the same trip.
"""

import csv
import datetime
import io
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schema import ARCHIVE_HEADERS, FLIGHT_FIELDS, Layout
from skyledger.sources.tables import TABLE_SCHEMAS, TEXT_TABLES, table_path
from tests.helpers import day, make_zip

AIRPORTS = [
    "HUB",
    "HUB",
    "HUB",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "hub",
    "HUB ",
    "ＨＵＢ",
    "𝐀AA",
]
CARRIERS = [
    "C1",
    "C1",
    "C2",
    "NA",
    "Q0 (1)",
    "c1",
    "null",
    'C"3',
    *(f"D{number}" for number in range(6)),
]
FLIGHT_NUMBERS = ["7", "007", "999", "1000", "7A", "9" * 300]
TIMES = [0, 5, 700, 1159, 1200, 1201, 1800, 2400, 9999]
DELAYS = [-14.0, -14.0, -3.0, -0.25, 0.0, 0.5, 3.25, 15.0, 15.0, 40.0, 1300.0]
# Covers a leap day, a daylight saving transition, a year boundary and a month with no flights.
DATES = [
    *(
        day("2008-02-26") + datetime.timedelta(offset)
        for offset in (0, 1, 2, 2, 3, 4, 4, 6, 6, 8, 11, 13)
    ),
    *map(
        day,
        [
            "2007-12-30",
            "2008-01-01",
            "2007-10-15",
            "2008-03-27",
            "2008-04-01",
            "2008-04-03",
        ],
    ),
]
HOT_FLIGHT = {"origin": "AAA", "dest": "HUB", "flight_date": day("2008-02-28")}
INVALID_TEXTS = [
    "NaN",
    "Infinity",
    "abc",
    "2008-02-30",
    "8",
    "7:05",
    " 5",
    "1e3",
    "+5",
    "5.",
    ".5",
    "５",
    "2008-2-3",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def write_table(path: str | Path, table_name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((field, _ARROW_TYPES[dtype]) for field, dtype in columns)
        ),
        path,
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to a data directory. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "flights": _generate_flight_table(rng),
        "flight_archives": _generate_archives(rng),
        **_generate_request_tables(rng),
    }
    shared_flights = _generate_flights(rng, 900)
    for table_name, (column, layout) in TEXT_TABLES.items():
        lines = _generate_csv_lines(
            rng, shared_flights + _generate_flights(rng, 150), layout
        )
        tables[table_name] = (
            _build_extract_rows(rng, lines)
            if column == "line"
            else _build_topic_messages(rng, [*lines, None, None])
        )
    return tables


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _generate_flights(rng: random.Random, count: int) -> list[dict]:
    choices = [
        DATES,
        range(1, 8),
        TIMES,
        CARRIERS,
        FLIGHT_NUMBERS,
        AIRPORTS,
        AIRPORTS,
        DELAYS,
        DELAYS,
    ]
    flights = [dict(zip(FLIGHT_FIELDS, map(rng.choice, choices))) for _ in range(count)]
    flights = [
        _inject_nulls(rng, row if i % 3 else row | HOT_FLIGHT)
        for i, row in enumerate(flights)
    ]
    return flights + rng.choices(flights, k=count // 10)


def _generate_flight_table(rng: random.Random) -> list[dict]:
    flights = _generate_flights(rng, 500)
    flights += [
        flight | {"arr_delay": rng.choice([None, *DELAYS])}
        for flight in rng.sample(flights, 60)
    ]
    base_flight = next(flight for flight in flights if None not in flight.values())
    airport_chain = ["CCC", *(f"L{i}" for i in range(5))]
    edge_case_routes = [
        *zip(airport_chain, airport_chain[1:]),
        ("IS1", "IS2"),
        ("IS2", "IS1"),
        ("SELF", "SELF"),
        ("A,B", "A\nB"),
    ]
    flights += [
        base_flight | {"origin": origin, "dest": dest}
        for origin, dest in edge_case_routes
    ]
    # Add a recurring flight with a failure rate above 50% in October, December and January, and exactly 50% in February.
    for month, failure_count in {
        "2007-10": 6,
        "2007-12": 9,
        "2008-01": 7,
        "2008-02": 5,
    }.items():
        recurring_flight = base_flight | {
            "flight_num": "1",
            "flight_date": day(f"{month}-15"),
        }
        flights += [
            recurring_flight
            | {"arr_delay": rng.choice([None, 31.0]) if i < failure_count else 30.0}
            for i in range(10)
        ]
    rng.shuffle(flights)
    load_dates = [
        day("2008-02-29"),
        day("2008-03-01"),
        day("2008-03-31"),
        day("2008-05-02"),
    ]
    return [
        {"flight_id": 3 * i - 50, "loaded_on": rng.choice(load_dates), **row}
        for i, row in enumerate(flights)
    ]


def _format_fields(rng: random.Random, flight: dict, layout: Layout) -> list[str]:
    def format_field(field: str) -> str:
        value = flight.get(field)
        if value is None:
            return ""
        if rng.random() < 0.01:
            return rng.choice(INVALID_TEXTS)
        format_spec = (
            "04d"
            if field == "crs_dep_time"
            else ".2f" if isinstance(value, float) else ""
        )
        return format(value, rng.choice([format_spec, format_spec, ""]))

    return [format_field(field) for field in layout]


def _generate_csv_lines(
    rng: random.Random, flights: list[dict], layout: Layout
) -> list[str]:
    lines = [",".join(_format_fields(rng, flight, layout)) for flight in flights]
    lines += [
        "",
        " ",
        "," * (len(layout) - 1),
        ",".join(layout),
        lines[0] + ",",
        lines[1].rpartition(",")[0],
    ]
    lines += [lines[2].replace(",", ";"), "".join(lines[:200])]
    rng.shuffle(lines)
    return lines


def _build_extract_rows(rng: random.Random, lines: list[str]) -> list[dict]:
    source_files = [
        "2008-02/a.csv",
        "2008-02/deeper/b.csv",
        "2008-03/a.csv",
        "loose.csv",
    ]
    return [{"source_file": rng.choice(source_files), "line": line} for line in lines]


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    start = datetime.datetime(2008, 3, rng.choice([1, 9]), tzinfo=datetime.UTC)
    return start + datetime.timedelta(
        hours=rng.randrange(12), microseconds=rng.choice([-1, 0, 1])
    )


def _build_topic_messages(rng: random.Random, payloads: list[str | None]) -> list[dict]:
    ids = rng.sample(range(-100, 5000), len(payloads))
    return [
        {
            "message_id": message_id,
            "published_at": _random_timestamp(rng),
            "payload": payload,
        }
        for message_id, payload in zip(ids, payloads)
    ]


def _generate_request_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_trip(index: int) -> dict:
        random_route = dict(
            zip(
                ["origin", "stopover", "dest"],
                rng.choices([*AIRPORTS, "L4", "IS1", "XXX"], k=3),
            )
        )
        hot_trip = HOT_FLIGHT | {"stopover": "HUB"}
        return _inject_nulls(
            rng,
            (
                random_route | {"flight_date": rng.choice(DATES)}
                if index % 3
                else hot_trip
            ),
        )

    slots = ["B", "B", "A", "A", "b", "AM", None]
    return {
        "trip_requests": [
            {"request_id": 1000 - 7 * i, **generate_trip(i)} for i in range(400)
        ],
        "leg_lookups": [
            {"slot": rng.choice(slots), **generate_trip(i)} for i in range(200)
        ],
    }


def _build_archive_member(
    rng: random.Random, record_count: int, without: str = ""
) -> str:
    fields = rng.sample(
        [field for field in FLIGHT_FIELDS if field != without],
        len(FLIGHT_FIELDS) - bool(without),
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerow(["Remarks", *(ARCHIVE_HEADERS[field] for field in fields)])
    for flight in _generate_flights(rng, record_count):
        record = [
            rng.choice(["", "a, b", 'said "late"', "two\nlines", "back\\"]),
            *_format_fields(rng, flight, fields),
        ]
        writer.writerow(
            rng.choices([record, record[:-2], [*record, "surplus"], []], [20, 1, 1, 1])[
                0
            ]
        )
    return buffer.getvalue()


def _generate_archives(rng: random.Random) -> list[dict]:
    valid_zip = make_zip(
        {
            "a.csv": _build_archive_member(rng, 900),
            "deep/b.csv": _build_archive_member(rng, 600),
            "DATA.CSV": "x",
            "readme.html": '"',
        }
    )
    uncompressed_zip = make_zip(
        {
            "a.csv": _build_archive_member(rng, 5),
            "b.csv": _build_archive_member(rng, 5),
        },
        compression=0,
    )
    contents_by_path = {
        "2008/sound.zip": valid_zip,
        "2008/again.zip": valid_zip,
        "2008_old/sound.zip": valid_zip,
        "2007/other_year.zip": make_zip({"a.csv": _build_archive_member(rng, 30)}),
        "x2008/other_folder.zip": make_zip({"a.csv": _build_archive_member(rng, 30)}),
        "2008/no_dep_delay.zip": make_zip(
            {"a.csv": _build_archive_member(rng, 30, without="dep_delay")}
        ),
        "2008/no_carrier.zip": make_zip(
            {
                "a.csv": _build_archive_member(rng, 9),
                "b.csv": _build_archive_member(rng, 9, without="carrier"),
            }
        ),
        "2008/two_lacks.zip": make_zip(
            {
                "a.csv": _build_archive_member(rng, 9, "dest"),
                "b.csv": _build_archive_member(rng, 9, "flight_date"),
            }
        ),
        "2008/header_only.zip": make_zip({"a.csv": _build_archive_member(rng, 0)}),
        "2008/empty_member.zip": make_zip({"a.csv": ""}),
        "2008/no_data.zip": make_zip({"readme.html": "<p>"}),
        "2008/open_quote.zip": make_zip(
            {"a.csv": _build_archive_member(rng, 5) + '"never closed'}
        ),
        "2008/not_utf8.zip": make_zip(
            {"a.csv": _build_archive_member(rng, 5).encode() + b"\xff\n"}
        ),
        "2008/bad_checksum.zip": b"Remarkz".join(
            uncompressed_zip.rsplit(b"Remarks", 1)
        ),
        "2008/cut_off.zip": valid_zip[: len(valid_zip) // 2],
        "2008/empty.zip": b"",
        "2007/empty.zip": b"",
        "2008/web_page.zip": b"<html>Not found</html>",
    }
    return [
        {"archive_path": path, "received_at": _random_timestamp(rng), "zip_bytes": data}
        for path, data in contents_by_path.items()
    ]
