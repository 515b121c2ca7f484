"""The archive jobs, against a record-by-record reading with Python's own ZIP and CSV libraries."""

import csv
import io
import os
import re
import zipfile
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger import cli, storage
from skyledger.jobs import archives as jobs
from skyledger.jobs import chains
from skyledger.jobs.deliveries import flight_corrections_upsert
from skyledger.jobs.feeds import export_flight_feeds
from skyledger.operators.feeds import format_feed_messages
from skyledger.operators.itineraries import BRIEF_ANSWER_COLUMNS
from skyledger.plans import archives as queries
from skyledger.plans import trips_sql
from skyledger.schema import ARCHIVE_HEADERS, FLIGHT_FIELDS, LEG_LAYOUT, ROUTE_LAYOUT
from skyledger.sinks.versioned import job_table
from skyledger.sources import unzip
from skyledger.sources.archives import read_archives
from skyledger.sources.lines import read_flights
from skyledger.sources.tables import table_path
from skyledger.streaming.ingest import stream_archive_ingest
from skyledger.streaming.runner import CATCH_UP
from tests import odd_tables
from tests.helpers import (
    assert_rows,
    to_multiset,
    day,
    physical_plan,
    run_sql,
    table_rows,
    read_text_lines,
    write_file,
    make_zip,
)

DELAY_PARSER = (r"-?[0-9]+(\.[0-9]+)?", float)
FIELD_PARSERS = {
    "flight_date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", day),
    "day_of_week": ("[1-7]", int),
    "crs_dep_time": ("[0-9]{1,4}", int),
    "dep_delay": DELAY_PARSER,
    "arr_delay": DELAY_PARSER,
}


def read_archive_members(archive: dict) -> list[list[list[str]]] | None:
    """The header and records of each data member, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])) as opened:
            texts = [
                opened.read(name).decode()
                for name in opened.namelist()
                if name.endswith(".csv")
            ]
        readers = [
            csv.reader(io.StringIO(text, newline=""), strict=True) for text in texts
        ]
        return [[row for row in reader if row] or [[]] for reader in readers]
    except Exception:
        return None


def find_missing_columns(members: list, fields: tuple) -> list[str]:
    return [
        name
        for name in map(ARCHIVE_HEADERS.get, fields)
        if any(name not in rows[0] for rows in members)
    ]


def read_archive_records(archive: dict, fields: tuple) -> list[list[str]] | None:
    members = read_archive_members(archive)
    if members is None or find_missing_columns(members, fields):
        return None
    named = [
        dict(zip(header, record)) for header, *records in members for record in records
    ]
    return [
        [record.get(ARCHIVE_HEADERS[field], "") for field in fields] for record in named
    ]


def read_all_records(data_dir: str, fields: tuple, folder: str = "") -> list[list[str]]:
    archives = [
        row
        for row in table_rows(data_dir, "flight_archives")
        if row["archive_path"].startswith(folder)
    ]
    return [
        record
        for archive in archives
        for record in read_archive_records(archive, fields) or []
    ]


def parse_record(record: list[str], fields: tuple) -> tuple:
    def value(text: str, field: str):
        pattern, convert = FIELD_PARSERS.get(field, ("(?s).+", str))
        try:
            return convert(text) if re.fullmatch(pattern, text) else None
        except ValueError:
            return None

    return tuple(map(value, record, fields))


def expected_audit(archives: list[dict]) -> list[tuple]:
    def verdict(archive: dict) -> tuple:
        members = read_archive_members(archive)
        if members is None:
            return "unreadable", None, None, None
        missing = ",".join(find_missing_columns(members, FLIGHT_FIELDS)) or None
        status = "no_data" if not members else "missing_header" if missing else "ok"
        return status, len(members), sum(len(rows) - 1 for rows in members), missing

    def original(archive: dict) -> str | None:
        first = min(
            other["archive_path"]
            for other in archives
            if other["zip_bytes"] == archive["zip_bytes"]
        )
        return None if first == archive["archive_path"] else first

    return [
        (archive["archive_path"], *verdict(archive), original(archive))
        for archive in archives
    ]


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def root(odd_data, tmp_path_factory) -> str:
    """The odd archives as files in their year folders."""
    folder = tmp_path_factory.mktemp("archives")
    for archive in table_rows(odd_data, "flight_archives"):
        write_file(folder / archive["archive_path"], archive["zip_bytes"])
    return write_file(folder / "index.txt", ["not in a year folder"])


@pytest.fixture(scope="module")
def extracted(odd_data, tmp_path_factory) -> str:
    """A data folder whose leg lines are the records of the odd archives of 2008."""
    lines = [
        {"source_file": "a", "line": ",".join(record)}
        for record in read_all_records(odd_data, LEG_LAYOUT, "2008/")
    ]
    tables = {
        "leg_lines": lines,
        "trip_requests": table_rows(odd_data, "trip_requests"),
    }
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("extracted"), tables)


def test_route_extract(spark, data_dir):
    expected = [
        parse_record(record, ROUTE_LAYOUT)
        for record in read_all_records(data_dir, ROUTE_LAYOUT)
    ]
    assert to_multiset(queries.archive_route_extract(spark, data_dir)) == to_multiset(
        expected
    )


def test_leg_extract(spark, data_dir):
    expected = [
        parse_record(record, LEG_LAYOUT)
        for record in read_all_records(data_dir, LEG_LAYOUT, "2008/")
    ]
    assert to_multiset(queries.archive_leg_extract(spark, data_dir)) == to_multiset(
        expected
    )


def test_leg_messages(spark, data_dir):
    expected = [
        (",".join(record),)
        for record in read_all_records(data_dir, LEG_LAYOUT, "2008/")
    ]
    assert to_multiset(queries.archive_leg_publish(spark, data_dir)) == to_multiset(
        expected
    )


def test_flight_table(spark, data_dir):
    expected = [
        (archive["archive_path"], *parse_record(record, FLIGHT_FIELDS))
        for archive in table_rows(data_dir, "flight_archives")
        for record in read_archive_records(archive, FLIGHT_FIELDS) or []
    ]
    assert to_multiset(queries.archive_flight_table(spark, data_dir)) == to_multiset(
        expected
    )


def test_audit(spark, data_dir):
    assert_rows(
        queries.archive_audit(spark, data_dir),
        expected_audit(table_rows(data_dir, "flight_archives")),
    )


def test_audit_of_files_includes_the_empty_ones(
    spark, odd_data, root, output, as_if_large
):
    assert_rows(
        jobs.archive_audit(spark, root, output),
        expected_audit(table_rows(odd_data, "flight_archives")),
    )


def test_published_messages_keep_the_text_of_the_archives(
    spark, odd_data, root, output, tmp_path
):
    returned = jobs.archive_leg_publish(
        spark, root, "2008", str(tmp_path / "topic"), output
    )
    expected = [
        (",".join(record),)
        for record in read_all_records(odd_data, LEG_LAYOUT, "2008/")
    ]
    assert (
        to_multiset(returned)
        == to_multiset(spark.read.parquet(str(tmp_path / "topic")).select("payload"))
        == to_multiset(expected)
    )


def test_the_written_extract_holds_the_records_and_skipped_archives_are_listed(
    spark, root, output
):
    legs = jobs.archive_leg_extract(spark, root, "2008", output)
    assert to_multiset(
        read_flights(spark, f"{output}/legs", LEG_LAYOUT)
    ) == to_multiset(legs)
    skipped = {
        row.archive_path: row
        for row in spark.read.parquet(f"{output}/skipped").collect()
    }
    unreadable = [
        "open_quote",
        "not_utf8",
        "bad_checksum",
        "cut_off",
        "empty",
        "web_page",
    ]
    assert {path: row.reason for path, row in skipped.items()} == {
        **{f"2008/{name}.zip": "unreadable" for name in unreadable},
        **{
            f"2008/{name}.zip": "missing_header"
            for name in ["no_carrier", "two_lacks", "empty_member"]
        },
    }
    assert skipped["2008/two_lacks.zip"].detail == "FlightDate,Dest"


def test_a_code_with_a_comma_or_a_line_break_never_comes_back_as_another_airport(
    spark, tmp_path, output
):
    # Made up for the test, with the odd codes on purpose.
    write_file(
        tmp_path / "root" / "2008" / "a.zip",
        make_zip({"a.csv": 'Origin,Dest\n"A,1",B\n"C\nD",E\nF,G\n'}),
    )
    routes = jobs.archive_route_extract(spark, str(tmp_path / "root"), output)
    assert_rows(routes, [("A,1", "B"), ("C\nD", "E"), ("F", "G")])
    assert_rows(read_flights(spark, f"{output}/routes", ROUTE_LAYOUT), [("F", "G")])
    assert_rows(
        spark.read.parquet(f"{output}/quarantine"), [("A,1", "B"), ("C\nD", "E")]
    )
    assert storage.read_json(spark, f"{output}/summary.json") == {"quarantined": 2}


def test_the_flight_table_feeds_the_delay_reports_and_the_merges(spark, tmp_path):
    root = str(tmp_path / "root")
    table = f"{tmp_path}/typed/table"

    def receive(name: str, seconds: int, *delays: str) -> dict:
        records = [f"2008-01-05,6,0700,C1,7,AAA,BBB,0,{delay}" for delay in delays]
        member = "\n".join(
            [",".join(map(ARCHIVE_HEADERS.get, FLIGHT_FIELDS)), *records]
        )
        write_file(
            path := tmp_path / "root" / "2008" / name, make_zip({"a.csv": member})
        )
        os.utime(path, (seconds, seconds))
        jobs.archive_flight_table(spark, root, f"{tmp_path}/typed")
        return {
            row.flight_id: (row.arr_delay, row.loaded_on)
            for row in spark.read.parquet(table).collect()
        }

    first = receive("z.zip", 1_201_823_999, "10", "")
    both = receive("a.zip", 1_201_824_000, "-3", "4")
    assert first.items() < both.items() and len(both) == 4
    assert {loaded_on for _, loaded_on in both.values()} == {
        day("2008-01-31"),
        day("2008-02-01"),
    }
    export_flight_feeds(spark, table, f"{tmp_path}/feeds")
    cli.main(["route_arrival_delay", f"{tmp_path}/feeds/extract", f"{tmp_path}/means"])
    assert read_text_lines(tmp_path, "means", "report") == ["AAA,BBB\t3.67"]
    current = flight_corrections_upsert(spark, table, f"{tmp_path}/current")
    assert_rows(current.select("arr_delay", "versions"), [(4.0, 4)])
    assert (
        "flight_id"
        not in format_feed_messages(spark.read.parquet(table).drop("flight_id")).columns
    )


def test_only_the_folder_of_the_year_is_listed(spark, root):
    assert {
        path.split("/")[-2] for path in read_archives(spark, root, [2008]).inputFiles()
    } == {"2008"}


def test_strict_mode_fails_before_anything_is_sent(spark, root, output, tmp_path):
    with pytest.raises(jobs.BadArchiveError, match="2007/empty.zip"):
        jobs.archive_leg_publish(
            spark, root, "2007", str(tmp_path / "topic"), output, strict=True
        )
    assert not (tmp_path / "topic").exists()
    assert (
        jobs.archive_leg_extract(spark, root, "x2008", output, strict=True).count() > 0
    )


def test_the_flight_table_survives_a_rerun_and_is_read_by_year(spark, root, output):
    first = to_multiset(jobs.archive_flight_table(spark, root, output))
    assert to_multiset(jobs.archive_flight_table(spark, root, output)) == first
    one_year = spark.read.parquet(f"{output}/table").filter("flight_year = 2007")
    assert re.search(
        r"PartitionFilters: .*flight_year#\d+ = 2007", physical_plan(one_year)
    )
    assert {row.flight_date.year for row in one_year.collect()} == {2007}


def test_trip_search_resumes_after_its_last_finished_stage(
    spark, odd_data, root, extracted, output
):
    arguments = (spark, root, "2008", table_path(odd_data, "trip_requests"), output)
    with mock.patch.object(
        chains, "find_itineraries", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        chains.archive_to_itineraries(*arguments)
    with mock.patch.multiple(
        chains, unpack_archives=None, store_extract=None, store_best_legs=None
    ):
        answers = chains.archive_to_itineraries(*arguments).select(
            *BRIEF_ANSWER_COLUMNS
        )
    assert_rows(
        answers,
        run_sql(extracted, trips_sql.FIND_ITINERARIES)
        .select(*BRIEF_ANSWER_COLUMNS)
        .fetchall(),
    )
    assert answers.filter("found").count() > 0
    with pytest.raises(ValueError, match="new output folder"):
        chains.archive_to_itineraries(spark, root, "2007", *arguments[3:])


def test_the_live_chain_publishes_once_and_streams_in_several_batches(
    spark, odd_data, root, extracted, tmp_path
):
    expected = run_sql(extracted, trips_sql.BEST_LEGS).fetchall()
    for _ in range(2):
        assert_rows(
            chains.archive_to_live_best_legs(spark, root, "2008", str(tmp_path)),
            expected,
        )
    assert spark.read.parquet(str(tmp_path / "topic")).count() == len(
        read_all_records(odd_data, LEG_LAYOUT, "2008/")
    )
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()


def test_both_chains_also_run_from_a_table_of_archives(spark, odd_data, extracted):
    answers = run_sql(extracted, trips_sql.FIND_ITINERARIES).select(
        *BRIEF_ANSWER_COLUMNS
    )
    assert_rows(queries.archive_to_itineraries(spark, odd_data), answers.fetchall())
    assert_rows(
        queries.archive_to_live_best_legs(spark, odd_data),
        run_sql(extracted, trips_sql.BEST_LEGS).fetchall(),
    )


def test_load_log(spark, odd_data):
    expected, seen = [], set()
    for archive in sorted(
        table_rows(odd_data, "flight_archives"),
        key=lambda a: (a["received_at"], a["archive_path"]),
    ):
        records = read_archive_records(archive, LEG_LAYOUT)
        status = (
            "duplicate"
            if archive["zip_bytes"] in seen
            else "rejected" if records is None else "loaded"
        )
        expected.append(
            (archive["archive_path"], status, len(records) if status == "loaded" else 0)
        )
        seen.add(archive["zip_bytes"])
    assert_rows(queries.stream_archive_ingest(spark, odd_data), expected)


def test_arriving_files_are_loaded_once_even_if_a_batch_stops_halfway(
    spark, tmp_path, output
):
    header = ",".join(ARCHIVE_HEADERS[field] for field in LEG_LAYOUT)
    first, second = (
        make_zip({"a.csv": f"{header}\n2008-01-01,0700,C1,{number},AAA,BBB,"})
        for number in (1, 2)
    )
    root = tmp_path / "root"
    write_file(root / "2008" / "z.zip", first)
    with mock.patch(
        "skyledger.streaming.ingest._log_entries", side_effect=InterruptedError
    ):
        with pytest.raises(Exception, match="InterruptedError"):
            stream_archive_ingest(spark, str(root), output, trigger=CATCH_UP)
    write_file(root / "2007" / "again.zip", first)
    write_file(root / "2008" / "new.zip", second)
    stream_archive_ingest(spark, str(root), output, trigger=CATCH_UP)
    assert_rows(
        job_table(spark, output).read().select("archive_path", "status", "legs"),
        [
            ("2008/z.zip", "loaded", 1),
            ("2007/again.zip", "duplicate", 0),
            ("2008/new.zip", "loaded", 1),
        ],
    )
    legs = [
        (day("2008-01-01"), 700, "C1", number, "AAA", "BBB", None) for number in "12"
    ]
    assert_rows(job_table(spark, output, "legs").read(), legs)


def unpack(member: str | bytes) -> tuple[str, list[tuple]]:
    """The status and the routes of an archive with one data member."""
    batch = pa.record_batch(
        {"archive_path": ["a.zip"], "zip_bytes": [make_zip({"a.csv": member})]}
    )
    *records, verdict = pa.Table.from_batches(
        unzip.unpack_batches([batch], {"origin": "O", "dest": "D"})
    ).to_pylist()
    return verdict["status"], [(record["origin"], record["dest"]) for record in records]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\r\n \\é\ufeff', max_size=4), max_size=5), max_size=8
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
    block_bytes=st.integers(1, 60),
    held_bytes=st.sampled_from([0, 1 << 20]),
)
def test_any_csv_reads_back_whatever_the_block_size(
    records, line_end, block_bytes, held_bytes
):
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows([["D", "a\nb", "O"], *records])
    padded = [[*record, "", ""] for record in records if record]
    with mock.patch.multiple(unzip, BLOCK_BYTES=block_bytes, HELD_BYTES=held_bytes):
        status, routes = unpack(text.getvalue())
    assert status == "ok"
    assert to_multiset(routes) == to_multiset(
        (record[2] or None, record[0] or None) for record in padded
    )


# Made up for the test, with the damage on purpose.
@pytest.mark.parametrize(
    "tail",
    [b'"open', b'"closed"early,B', b'in"side,B', b"bare\rreturn,B", b"\xc3\x28,B"],
)
def test_one_broken_record_makes_the_whole_archive_unreadable(tail):
    with mock.patch.object(unzip, "BLOCK_BYTES", 16):
        assert unpack(b"O,D\n" + b"AAA,BBB\n" * 20 + tail) == ("unreadable", [])


def test_a_stray_quote_is_rejected_without_reading_on():
    # Made up for the test, with the damage on purpose.
    member = io.BytesIO(b'O,D\nin"side,B\n' + b"AAA,BBB\n" * 1000)
    with mock.patch.object(unzip, "BLOCK_BYTES", 64), pytest.raises(
        ValueError, match="RFC 4180"
    ):
        list(unzip._iter_record_blocks(member))
    assert member.tell() < 100


def test_a_byte_order_mark_and_leading_blank_lines_are_not_part_of_the_header():
    assert unpack("\ufeff\r\n\nO,D\r\nNA,null") == ("ok", [("NA", "null")])
