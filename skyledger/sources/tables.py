"""Schemas and readers for input tables in a data directory and for tables written by upstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import storage
from skyledger.address import Address
from skyledger.schema import (
    DELAY_LAYOUT,
    FLIGHT_FIELDS,
    LEG_LAYOUT,
    ROUTE_LAYOUT,
    WIDE_LAYOUT,
    typed_schema,
)
from skyledger.sinks.versioned import VersionedTable

FLIGHT_SCHEMA = f"flight_id bigint, {typed_schema(FLIGHT_FIELDS)}, loaded_on date"
ARCHIVE_SCHEMA = "archive_path string, received_at timestamp, zip_bytes binary"
LINE_SCHEMA = "source_file string, line string"
MESSAGE_SCHEMA = "message_id bigint, published_at timestamp, payload string"
REQUEST_SCHEMA = (
    "request_id bigint, origin string, stopover string, dest string, flight_date date"
)
LOOKUP_SCHEMA = "origin string, dest string, flight_date date, slot string"
BEST_LEG_SCHEMA = f"slot string, {typed_schema(LEG_LAYOUT)}"

TABLE_SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "flight_archives": ARCHIVE_SCHEMA,
    "flight_lines": LINE_SCHEMA,
    "leg_lines": LINE_SCHEMA,
    "route_lines": LINE_SCHEMA,
    "delay_messages": MESSAGE_SCHEMA,
    "leg_messages": MESSAGE_SCHEMA,
    "route_messages": MESSAGE_SCHEMA,
    "trip_requests": REQUEST_SCHEMA,
    "leg_lookups": LOOKUP_SCHEMA,
}

TOPICS = tuple(
    name for name, schema in TABLE_SCHEMAS.items() if schema == MESSAGE_SCHEMA
)

# The text column and layout of each table that holds unparsed lines or messages.
TEXT_TABLES = {
    "flight_lines": ("line", WIDE_LAYOUT),
    "leg_lines": ("line", LEG_LAYOUT),
    "route_lines": ("line", ROUTE_LAYOUT),
    "delay_messages": ("payload", DELAY_LAYOUT),
    "leg_messages": ("payload", LEG_LAYOUT),
    "route_messages": ("payload", ROUTE_LAYOUT),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return storage.join(data_dir, f"{name}.parquet")


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` points to a Parquet table of lines or archives, rather than to raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """Read the table at an address. Versioned tables, written by streams or merges, are read at the latest commit."""
    address = Address.parse(table)
    if address.folder:
        versioned_table = VersionedTable(spark, address.folder)
        if versioned_table.exists():
            return versioned_table.read()
    return spark.read.load(address.folder, format=address.format, **address.options)


def read_best_legs(spark: SparkSession, table: str) -> DataFrame:
    """Read the best-leg table written by the batch, incremental merge or streaming job."""
    path = Address.parse(table).folder
    if path and storage.list_names(spark, path) == [storage.FINISHED_MARKER]:
        # An empty partitioned table has no data files to infer the schema from.
        return spark.read.schema(BEST_LEG_SCHEMA).parquet(path)
    return read_stored(spark, table)
