"""Helpers for building test inputs and comparing results."""

import collections
import datetime
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import Layout
from skyledger.sources.lines import decode_lines
from skyledger.sources.tables import (
    FLIGHT_SCHEMA,
    REQUEST_SCHEMA,
    TABLE_SCHEMAS,
    table_path,
)

# Disable automatic broadcast joins and partition coalescing so that small inputs are planned like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

day = datetime.date.fromisoformat


def _to_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> collections.Counter:
    """Return the rows as a multiset of tuples."""
    return collections.Counter(_to_tuples(rows))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance because summation order can vary."""

    def sort_key(row: tuple) -> list[str]:
        return [
            repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
            for value in row
        ]

    def approx_row(row: tuple) -> tuple:
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    assert sorted(_to_tuples(actual), key=sort_key) == [
        approx_row(row) for row in sorted(_to_tuples(expected), key=sort_key)
    ]


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(sql)


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def decoded(
    spark: SparkSession, layout: Layout, lines: Iterable[str | None]
) -> DataFrame:
    """Parse text lines into a typed DataFrame using ``layout``."""
    return decode_lines(
        spark.createDataFrame([(line,) for line in lines], "line string"), layout
    ).drop("line")


def flight_table(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    """Create a flights DataFrame with sequential IDs. Unspecified columns are null."""
    return spark.createDataFrame(
        [{"flight_id": flight_id, **row} for flight_id, row in enumerate(flights)],
        FLIGHT_SCHEMA,
    )


def trip_requests(spark: SparkSession, *trips: str, first_id: int = 1) -> DataFrame:
    """Create a trip requests DataFrame from ``origin,stopover,dest,date`` lines."""
    parsed_trips = [[field or None for field in trip.split(",")] for trip in trips]
    rows = [
        (request_id, *trip[:3], trip[3] and day(trip[3]))
        for request_id, trip in enumerate(parsed_trips, first_id)
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def write_file(path: Path, content: bytes | Iterable[str]) -> str:
    """Write bytes or text lines to ``path`` and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content
        if isinstance(content, bytes)
        else "".join(f"{line}\n" for line in content).encode()
    )
    return str(path.parent)


def read_text_lines(*path_segments: str | Path) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    return [
        line
        for part in sorted(Path(*path_segments).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as printed by ``explain``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
