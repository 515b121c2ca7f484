"""Format typed values as text for extracts, messages and reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import FIELD_TYPES

# A number format with enough decimal places for any double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def clock_text(hhmm: Column) -> Column:
    """Zero-pad an HHmm time to four digits."""
    return F.lpad(hhmm.cast("string"), 4, "0")


def two_decimals(value: Column) -> Column:
    """Format with exactly two decimals (e.g. -14.00), rounding half away from zero. Integers take a fast path."""
    int_value = value.try_cast("int")
    return F.coalesce(
        F.when(int_value == value, F.concat(int_value.cast("string"), F.lit(".00"))),
        value.try_cast("decimal(38,2)").cast("string"),
        F.when(value.isNotNull(), F.format_string("%.2f", value)),
    )


def shortest_decimal(value: Column) -> Column:
    """Format a double with the fewest decimals that round-trip (at least one) and no exponent: -14.0, 3.25, 0.0005."""
    needs_no_exponent = (value == 0) | F.abs(value).between(1e-3, 9e6)
    fixed_point = F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT))
    return F.when(needs_no_exponent, value.cast("string")).otherwise(fixed_point)


def field_text(field: str, *, lossless: bool = False) -> Column:
    """Format a typed flight column as text. Delays get two decimals, or more as needed if ``lossless`` is set."""
    value = F.col(field)
    if field == "crs_dep_time":
        return clock_text(value)
    if FIELD_TYPES[field] != "double":
        return value.cast("string")
    if lossless:
        return F.when(
            F.rint(value * 100) / 100 == value, two_decimals(value)
        ).otherwise(shortest_decimal(value))
    return two_decimals(value)


def join_fields(columns: Iterable[Column]) -> Column:
    """Concatenate string columns with commas. Nulls become empty fields to preserve field positions."""
    return F.concat_ws(",", *(F.coalesce(text, F.lit("")) for text in columns))


def contains_delimiter(text: Column) -> Column:
    """Check whether ``text`` contains a comma or line break, which makes it unsafe as an unquoted field."""
    return F.coalesce(
        text.contains(",") | text.contains("\n") | text.contains("\r"), F.lit(False)
    )


def any_field_contains_delimiter(layout: Iterable[str]) -> Column:
    """Check whether any string field in ``layout`` contains a comma or line break."""
    return contains_delimiter(
        F.concat_ws("", *(field for field in layout if FIELD_TYPES[field] == "string"))
    )


def quote_if_needed(text: Column) -> Column:
    """Apply CSV quoting only if ``text`` contains a delimiter. Intended for human-readable output."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(contains_delimiter(text), quoted).otherwise(text)


def format_flight_line(layout: Iterable[str]) -> Column:
    """Serialize the typed columns in ``layout`` losslessly as one comma-separated line."""
    return join_fields(
        (
            quote_if_needed(F.col(field))
            if FIELD_TYPES[field] == "string"
            else field_text(field, lossless=True)
        )
        for field in layout
    )
