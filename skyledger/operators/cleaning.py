"""Parsing, cleaning and data quality reporting for raw records."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import PARTS, parse_field, with_split_fields
from skyledger.operators.skew import skew_join
from skyledger.schema import LEG_LAYOUT, ROUTE_LAYOUT, Layout


def extract_fields(
    raw: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the string ``fields`` of archive records into typed columns. Invalid values become null; rows are kept."""
    return raw.select(
        *keep, *(parse_field(F.col(field), field).alias(field) for field in fields)
    )


def extract_routes(raw: DataFrame) -> DataFrame:
    """Extract origin and dest from every archive record, without filtering or deduplication."""
    return extract_fields(raw, ROUTE_LAYOUT)


def extract_legs(raw: DataFrame) -> DataFrame:
    """Extract the seven typed leg fields from every archive record, including incomplete ones."""
    return extract_fields(raw, LEG_LAYOUT)


def is_complete(required_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``required_cols`` are non-null."""
    return functools.reduce(
        operator.and_, (F.col(name).isNotNull() for name in required_cols)
    )


def filter_complete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``required_cols``. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return df.filter(is_complete(required_cols))


def profile_field_validity(
    lines: DataFrame, layout: Layout, text_col: str = "line"
) -> DataFrame:
    """Return one row per field of ``layout``, counting lines in four validity categories in a single pass.

    A feed in the wrong layout shows up as ``wrong_field_count``, and swapped columns show up as ``invalid_values``.
    """
    parts = F.col(PARTS)
    counts = [F.count_if(parts.isNull()).alias("wrong"), F.count(parts).alias("split")]
    for index, field in enumerate(layout):
        counts.append(F.count_if(F.get(parts, index) == "").alias(f"empty_{field}"))
        counts.append(
            F.count(parse_field(F.get(parts, index), field)).alias(f"valid_{field}")
        )
    report = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col("wrong").alias("wrong_field_count"),
            F.col(f"empty_{field}").alias("empty_values"),
            (F.col("split") - F.col(f"empty_{field}") - F.col(f"valid_{field}")).alias(
                "invalid_values"
            ),
            F.col(f"valid_{field}").alias("valid_values"),
        )
        for field in layout
    ]
    return (
        with_split_fields(lines, text_col, layout)
        .agg(*counts)
        .select(F.inline(F.array(report)))
    )


def mark_duplicates(archives: DataFrame) -> DataFrame:
    """Add ``copy_of``: the lowest ``archive_path`` with the same ``digest``, or null for that archive itself."""
    originals = archives.groupBy("digest").agg(F.min("archive_path").alias("copy_of"))
    joined = skew_join(archives, originals, ["digest"], spread_by=["archive_path"])
    return joined.withColumn("copy_of", F.nullif("copy_of", "archive_path"))
