"""Date and time expressions for departure slots, hours, weekdays and months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slot codes: B for departures at or before noon, A for departures after noon.
MORNING = "B"
AFTERNOON = "A"
NOON = 1200

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def departure_slot(hhmm: Column) -> Column:
    """Return the slot code for an HHmm time."""
    return F.when(hhmm <= NOON, MORNING).when(hhmm > NOON, AFTERNOON)


def departure_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHmm time; 2400 is hour 24."""
    return F.floor(hhmm / 100).cast("int")


def weekday_name(day_of_week: Column) -> Column:
    """Map 1-7 to Monday-Sunday, and any other value to null."""
    return F.get(F.lit(list(WEEKDAYS)), day_of_week - 1)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def between_days(date_col: str, min_day: int | None, max_day: int | None) -> Column:
    """Check whether ``date_col`` is between two ``unix_date`` day numbers. Supports Parquet predicate pushdown.

    Bounds derived from the data are passed as integers because Python dates only cover the years 1 to 9999.
    """
    return F.col(date_col).between(
        *(F.date_from_unix_date(F.lit(day).cast("int")) for day in (min_day, max_day))
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, regardless of the session time zone."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def utc_date(epoch_hours: Column) -> Column:
    """Return the UTC date of an ``epoch_hour``."""
    return F.date_from_unix_date(F.floor(epoch_hours / 24).cast("int"))


def utc_hour(epoch_hours: Column) -> Column:
    """Return the UTC hour of day (0-23) of an ``epoch_hour``."""
    return F.pmod(epoch_hours, F.lit(24)).cast("int")
