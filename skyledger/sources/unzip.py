"""Executor-side archive scan that converts ZIP bytes to Arrow record batches.

Spark cannot read ZIP files, so this is the only step that runs in Python. Members are decompressed in blocks, which
Arrow validates and parses; only headers and records with too few or too many fields are parsed in Python. The module
is serialized to the executors by value, so it must not import the rest of the package.
"""

import codecs
import csv
import io
import itertools
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

OK = "ok"
UNREADABLE = "unreadable"
NO_DATA = "no_data"
MISSING_HEADER = "missing_header"

BLOCK_BYTES = 8 << 20
HELD_BYTES = 128 << 20

VERDICT = pa.schema(
    [
        ("archive_path", pa.string()),
        ("status", pa.string()),
        ("members", pa.int32()),
        ("records", pa.int64()),
        ("missing_headers", pa.string()),
        ("error", pa.string()),
    ]
)

# RFC 4180 grammar with LF or CRLF line endings. Arrow's parser alone would accept malformed quoting.
_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_WELL_FORMED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*\z"
_WELL_BEGUN = rf'\A(?:{_FIELD}(?:,|\r?\n))*(?:{_FIELD}\r?|"(?:[^"]|"")*)\z'
_FIRST_RECORD = re.compile(rb'(?:"[^"]*+"|[^"\n]++)*+')

# Exceptions the ZIP and CSV libraries raise on truncated, corrupt, encrypted or non-UTF-8 content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _validate_block(block: bytes) -> bytes:
    text = pa.array([block], pa.large_binary()).cast(pa.large_string())
    if not pc.match_substring_regex(text, _WELL_FORMED)[0].as_py():
        raise ValueError("a data member is not RFC 4180 CSV")
    return block


def _end_of_last_record(data: bytes, quoted: bool) -> int:
    """Return the offset after the last unquoted line feed, or 0. ``quoted`` means ``data`` starts inside quotes."""
    end = len(data)
    quote_count = data.count(b'"') + quoted
    while end >= 0:
        quote_pos = data.rfind(b'"', 0, end)
        if (
            quote_count % 2 == 0
            and (newline_pos := data.rfind(b"\n", quote_pos + 1, end)) >= 0
        ):
            return newline_pos + 1
        end, quote_count = quote_pos, quote_count - 1
    return 0


def _advance_parser_state(state: bytes, chunk: bytes) -> bytes:
    """Validate the next ``chunk`` of a partial record and return the new parser state.

    The state is at most two bytes that the grammar treats as equivalent to the record read so far.
    """
    prefix = state + chunk
    if not pc.match_substring_regex(pa.array([prefix], pa.large_binary()), _WELL_BEGUN)[
        0
    ].as_py():
        raise ValueError("a data member is not RFC 4180 CSV")
    return b'"' if prefix.count(b'"') % 2 else prefix[-1:].replace(b'"', b'""')


def _iter_record_blocks(member: IO[bytes]) -> Iterator[bytes]:
    """Split a ZIP member into validated blocks of complete records, stripping leading blank lines from each block.

    Records can be any length but are validated incrementally, so an invalid quote is rejected as soon as it is read.
    """
    pending = [member.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)]
    state = _advance_parser_state(b"", pending[0])
    while chunk := member.read(BLOCK_BYTES):
        if end := _end_of_last_record(chunk, quoted=state == b'"'):
            if block := _validate_block(b"".join([*pending, chunk[:end]])).lstrip(
                b"\r\n"
            ):
                yield block
            pending, state = [], b""
        pending.append(chunk[end:])
        state = _advance_parser_state(state, pending[-1])
    if block := _validate_block(b"".join(pending)).lstrip(b"\r\n"):
        yield block


def _split_records(records: list[str]) -> list[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), *map(len, records)))
    return list(csv.reader(records))


def _read_header(blocks: Iterator[bytes]) -> tuple[list[str], Iterator[bytes]]:
    """Return a member's column names and its blocks with the header row removed."""
    first_block = next(blocks, None)
    if first_block is None:
        return [], blocks
    end = _FIRST_RECORD.match(first_block).end()
    return _split_records([first_block[:end].decode()])[0], itertools.chain(
        [first_block[end:]], blocks
    )


def _select_columns(
    block: bytes, num_columns: int, positions: Mapping[str, int]
) -> Iterator[pa.Table]:
    """Yield tables of the columns at ``positions`` as strings, with nulls for empty or missing fields."""
    ragged_rows: list[str] = []

    def collect_ragged_row(row) -> str:
        ragged_rows.append(row.text)
        return "skip"

    names = {position: field for field, position in positions.items()}
    yield arrow_csv.read_csv(
        pa.BufferReader(b"\n" + block),
        arrow_csv.ReadOptions(
            column_names=[
                names.get(position, str(position)) for position in range(num_columns)
            ],
            use_threads=False,
            block_size=len(block) + 2,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(positions, pa.string()),
            include_columns=list(positions),
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    if ragged_rows:
        records = [dict(enumerate(fields)) for fields in _split_records(ragged_rows)]
        columns = [
            pa.array([record.get(pos) or None for record in records], pa.string())
            for pos in positions.values()
        ]
        yield pa.table(columns, names=list(positions))


def _scan(
    content: bytes, headers: Mapping[str, str], scan_result: dict
) -> Iterator[pa.Table]:
    """Yield an archive's records up to the first read error, if any, then update ``scan_result`` in place."""
    record_count, missing_headers = 0, set()
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [
                entry for entry in archive.infolist() if entry.filename.endswith(".csv")
            ]
            for entry in members:
                with archive.open(entry) as member:
                    column_names, blocks = _read_header(_iter_record_blocks(member))
                    missing_headers.update(set(headers.values()) - set(column_names))
                    all_headers = [*column_names, *headers.values()]
                    positions = {
                        field: all_headers.index(header)
                        for field, header in headers.items()
                    }
                    for block in blocks:
                        for table in _select_columns(
                            block, len(column_names), positions
                        ):
                            record_count += table.num_rows
                            yield table
    except _DAMAGE as error:
        scan_result.update(status=UNREADABLE, error=f"{type(error).__name__}: {error}")
        return
    scan_result.update(
        status=NO_DATA if not members else MISSING_HEADER if missing_headers else OK,
        members=len(members),
        records=record_count,
        missing_headers=",".join(
            header for header in headers.values() if header in missing_headers
        )
        or None,
    )


def _read_validated_records(
    content: bytes, headers: Mapping[str, str], scan_result: dict
) -> Iterator[pa.Table]:
    """Yield all records of an archive, or none if any part is invalid.

    An archive too large to buffer is validated first and then read a second time.
    """
    buffered_tables, total_bytes = [], 0
    for table in _scan(content, headers, scan_result):
        total_bytes += table.get_total_buffer_size()
        if total_bytes <= HELD_BYTES:
            buffered_tables.append(table)
        else:
            buffered_tables.clear()
    if scan_result["status"] == OK:
        yield from (
            buffered_tables
            if total_bytes <= HELD_BYTES
            else _scan(content, headers, {})
        )


def _iter_archives(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    for path, content in zip(batch["archive_path"], batch["zip_bytes"]):
        yield {"archive_path": path.as_py()}, content.as_py()


def inspect_batches(
    batches: Iterator[pa.RecordBatch], headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield one scan result row per archive, with the input ``digest`` passed through as the last column."""
    for batch in batches:
        scan_results = []
        for scan_result, content in _iter_archives(batch):
            for _ in _scan(content, headers, scan_result):
                pass
            scan_results.append(scan_result)
        yield pa.RecordBatch.from_pylist(scan_results, VERDICT).append_column(
            "digest", batch["digest"]
        )


def unpacked_schema(headers: Mapping[str, str], numbered: bool = False) -> pa.Schema:
    """Return the scan result schema plus the requested fields as strings and, if ``numbered``, a ``record`` index."""
    fields = [(field, pa.string()) for field in headers]
    return pa.schema([*VERDICT, *fields, *[("record", pa.int64())] * numbered])


def unpack_batches(
    batches: Iterator[pa.RecordBatch],
    headers: Mapping[str, str],
    numbered: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the records of valid archives, with a null ``status``, and one scan result row per archive."""
    schema = unpacked_schema(headers, numbered)
    for batch in batches:
        scan_results = []
        for scan_result, content in _iter_archives(batch):
            offset = 0
            for table in _read_validated_records(content, headers, scan_result):
                path = pa.repeat(
                    pa.scalar(scan_result["archive_path"], pa.string()), table.num_rows
                )
                null_columns = [
                    pa.nulls(table.num_rows, dtype) for dtype in VERDICT.types[1:]
                ]
                row_numbers = [np.arange(offset, offset + table.num_rows)] * numbered
                offset += table.num_rows
                yield from pa.table(
                    [path, *null_columns, *table.columns, *row_numbers], schema=schema
                ).to_batches()
            scan_results.append(scan_result)
        yield pa.RecordBatch.from_pylist(scan_results, schema)
