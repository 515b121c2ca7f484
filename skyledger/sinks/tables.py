"""Writers for result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.address import Address
from skyledger.sinks.files import partition_overwrite_writer, replace_folder


def write_result_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, so reruns are idempotent, and read it back."""
    replace_folder(
        df.sparkSession,
        path,
        df.write.mode("append").partitionBy(*partition_by).parquet,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only those partitions of the Parquet table at ``path`` that are present in ``df``."""
    partition_overwrite_writer(df, path).parquet(path, partitionBy=partition_by)


def mirror_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` using the connector in the ``table`` address. Keyed stores such as Cassandra upsert by key.

    If the target schema differs, the address lists the columns to write, each as ``source`` or ``source:target``:
    ``?columns=origin:airport,dest,avg_delay:delay``.
    """
    address = Address.parse(table)
    options = dict(address.options)
    if columns := options.pop("columns", None):
        column_mappings = [column.split(":") for column in columns.split(",")]
        df = df.select(
            *(df[mapping[0]].alias(mapping[-1]) for mapping in column_mappings)
        )
    df.write.save(address.folder, address.format, mode="append", **options)
