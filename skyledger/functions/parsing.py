"""Parse text into typed flight fields. Nothing is trimmed or case-folded; empty or invalid text becomes null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema import FIELD_TYPES, Layout

PARTS = "_parts"

_MINUTES_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Spark's casts alone are too permissive: they accept padding, "NaN", "1e3" and dates without a day.
_FIELD_PATTERNS = {
    "flight_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "day_of_week": r"[1-7]",
    "crs_dep_time": r"[0-9]{1,4}",
    "dep_delay": _MINUTES_PATTERN,
    "arr_delay": _MINUTES_PATTERN,
}


def with_split_fields(lines: DataFrame, text_col: str, layout: Layout) -> DataFrame:
    """Add ``PARTS``: ``text_col`` split on commas, or null if the field count does not match ``layout``."""
    # Use two steps because Spark would split each line twice in a single ``when``.
    split_df = lines.withColumn(PARTS, F.split(text_col, ",", len(layout) + 1))
    return split_df.withColumn(
        PARTS, F.when(F.size(PARTS) == len(layout), F.col(PARTS))
    )


def parse_field(text: Column, field: str) -> Column:
    """Parse ``text`` as the type of ``field``, returning null if it is empty or invalid."""
    if field not in _FIELD_PATTERNS:
        return F.when(text != "", text)
    is_valid = text.rlike(rf"^{_FIELD_PATTERNS[field]}\z")
    value = text.try_cast(FIELD_TYPES[field])
    if FIELD_TYPES[field] == "double":
        # Overflow requires hundreds of digits, so short values skip the infinity check. Adding 0.0 turns -0.0 into 0.0.
        is_finite = (F.octet_length(text) < 300) | (F.abs(value) < float("inf"))
        return F.when(is_valid & is_finite, value + 0.0)
    return F.when(is_valid, value)
