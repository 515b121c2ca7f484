"""Text writers. Each overwrites a directory of part files; sorted output is ordered by file name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.formatting import format_flight_line
from skyledger.schema import Layout
from skyledger.sinks.files import partition_overwrite_writer, replace_folder
from skyledger.sinks.quarantine import send_with_quarantine


def write_lines(df: DataFrame, path: str, line: Column | str) -> None:
    """Write one ``line`` per row."""
    replace_folder(df.sparkSession, path, df.select(line).write.mode("append").text)


def replace_date_partitions(df: DataFrame, path: str, line: Column) -> None:
    """Write one ``line`` per row, partitioned by ``flight_date``. Partitions absent from ``df`` are unchanged."""
    rebalanced_df = df.select(line, "flight_date").hint("rebalance", "flight_date")
    partition_overwrite_writer(rebalanced_df, path).partitionBy("flight_date").text(
        path
    )


def write_extract(
    flights: DataFrame, path: str, layout: Layout, quarantine_path: str | None = None
) -> int:
    """Write typed flights as headerless comma-separated lines in ``layout`` and return the quarantined count.

    Flights with a delimiter in a field go to the table at ``quarantine_path``, by default ``<path>-quarantine``.
    """
    quarantine_path = quarantine_path or f"{path.rstrip('/')}-quarantine"
    return send_with_quarantine(
        flights,
        layout,
        quarantine_path,
        lambda df: write_lines(df, path, format_flight_line(layout)),
    )


def keyed_line(keys: Sequence[str], value: Column | str, separator: str) -> Column:
    """Format a row as ``key1,key2<separator>value``."""
    return F.concat_ws(separator, F.concat_ws(",", *keys), value)


def write_keyed_text(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    value: Column | str,
    *,
    order: Sequence[Column | str] | None = None,
    separator: str = "\t",
) -> None:
    """Write ``key1,key2<separator>value`` lines, sorted by ``order`` (``keys`` by default)."""
    write_lines(df.orderBy(*(order or keys)), path, keyed_line(keys, value, separator))
