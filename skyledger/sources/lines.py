"""Read and parse headerless comma-separated lines from files or topics."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.parsing import PARTS, parse_field, with_split_fields
from skyledger.schema import Layout
from skyledger.sources.tables import LINE_SCHEMA, is_parquet_table

OK = "ok"
WRONG_FIELD_COUNT = "wrong_field_count"
INVALID_VALUE = "invalid_value"


def folder_and_name(uri: Column) -> Column:
    """Return the last two segments of a file URI as a URL-decoded ``folder/name``."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -2), F.lit("+"), F.lit("%2B"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``source_file`` and ``line`` from all text files under ``path``, or from a ``.parquet`` table of lines."""
    if is_parquet_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return spark.read.text(path, recursiveFileLookup=True).select(
        folder_and_name(F.col("_metadata.file_path")).alias("source_file"),
        F.col("value").alias("line"),
    )


def read_flights(
    spark: SparkSession, path: str, layout: Layout, fields: Sequence[str] | None = None
) -> DataFrame:
    """Read the typed ``fields`` (all by default) from an extract in ``layout``, one row per line."""
    return decode_lines(read_lines(spark, path), layout, fields).select(
        *(fields or layout)
    )


def _parse(
    lines: DataFrame, layout: Layout, fields: Sequence[str], text: str
) -> DataFrame:
    parsed_columns = [
        parse_field(F.get(PARTS, layout.index(field)), field).alias(field)
        for field in fields
    ]
    # Use a generator to block predicate pushdown. With a plain projection, every filtered field would split and
    # validate the line again, which makes the scan several times slower.
    return with_split_fields(lines, text, layout).select(
        "*", F.inline(F.array(F.struct(*parsed_columns)))
    )


def decode_lines(
    lines: DataFrame,
    layout: Layout,
    fields: Sequence[str] | None = None,
    *,
    text: str = "line"
) -> DataFrame:
    """Parse the ``text`` column of a batch or streaming DataFrame and add the typed ``fields``.

    Empty or invalid fields are null, as are all fields of a line with the wrong field count. Request only the fields
    that a job needs to skip validating the others.
    """
    return _parse(lines, layout, fields or layout, text).drop(PARTS)


def validate_lines(
    lines: DataFrame, layout: Layout, *, text: str = "line", strict: bool = False
) -> DataFrame:
    """Decode all fields and add a ``status``: ok (even with empty fields), wrong_field_count or invalid_value.

    With ``strict``, the query fails on the first malformed line.
    """
    invalid_conditions = [
        (F.get(PARTS, index) != "") & F.col(field).isNull()
        for index, field in enumerate(layout)
    ]
    status = (
        F.when(F.col(PARTS).isNull(), WRONG_FIELD_COUNT)
        .when(functools.reduce(operator.or_, invalid_conditions), INVALID_VALUE)
        .otherwise(OK)
    )
    validated_df = (
        _parse(lines, layout, layout, text).withColumn("status", status).drop(PARTS)
    )
    if not strict:
        return validated_df
    error_message = F.format_string("Malformed line (%s): %s", "status", text)
    return validated_df.filter(
        F.assert_true(F.col("status") == OK, error_message).isNull()
    )
