"""Select and query best legs: the flight with the lowest arrival delay per route, date and half-day slot."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.schedule import departure_slot
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.ranking import top_k
from skyledger.schema import LEG_LAYOUT

# The date comes first because stored legs are sorted by this key and most reads filter on a date range.
LEG_KEY = ("flight_date", "origin", "dest", "slot")
# Ranked in ascending order. The columns after the delay are tie-breakers that make the result deterministic.
LEG_RANKING_COLUMNS = ("arr_delay", "crs_dep_time", "carrier", "flight_num")

KEY_COLUMNS = ("slot", "flight_date", "origin", "dest")
BEST_LEG_COLUMNS = (*KEY_COLUMNS, "crs_dep_time", "carrier", "flight_num", "arr_delay")
FLIGHT_DETAILS = ("carrier", "flight_num", "crs_dep_time", "arr_delay")
MONTH_PARTITION = "flight_month"

_REPEATS_PER_CHUNK = 1000


def tag_departure_slot(flights: DataFrame) -> DataFrame:
    """Add ``slot``: B for departures up to and including 1200, A for later ones."""
    return flights.withColumn("slot", departure_slot(F.col("crs_dep_time")))


def usable_legs(flights: DataFrame) -> DataFrame:
    """Keep the flights that have all seven leg fields and add their departure slot."""
    return tag_departure_slot(filter_complete_rows(flights, LEG_LAYOUT))


def best_legs(flights: DataFrame) -> DataFrame:
    """Return the top-ranked flight per slot, date and route. Supports batch and streaming input.

    Partial aggregation shuffles only one candidate per key from each task, so busy routes do not cause skew.
    """
    best = (
        usable_legs(flights)
        .groupBy(*LEG_KEY)
        .agg(F.min(F.struct(*LEG_RANKING_COLUMNS)).alias("best"))
    )
    return best.select(*LEG_KEY, "best.*").select(*BEST_LEG_COLUMNS)


def backup_legs(flights: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` distinct flights per slot, date and route, with ``extra_delay`` relative to the best."""
    ranked = top_k(
        usable_legs(flights).select(*BEST_LEG_COLUMNS).distinct(),
        LEG_RANKING_COLUMNS,
        k,
        within=LEG_KEY,
    )
    min_delay = F.first("arr_delay").over(
        Window.partitionBy(*LEG_KEY).orderBy(*LEG_RANKING_COLUMNS)
    )
    return ranked.withColumn("extra_delay", F.col("arr_delay") - min_delay)


def lookup_leg(
    legs: DataFrame, origin: str, dest: str, date: datetime.date, slot: str
) -> DataFrame:
    """Return the best leg for a single key, if it exists.

    On a stored table, all four predicates are pushed down to the scan and any monthly partitions are pruned.
    """
    if MONTH_PARTITION in legs.columns:
        legs = legs.filter(F.col(MONTH_PARTITION) == date.replace(day=1))
    for name, value in zip(LEG_KEY, (date, origin, dest, slot)):
        legs = legs.filter(F.col(name) == value)
    return legs.select(*BEST_LEG_COLUMNS)


def lookup_legs(legs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the best leg for each matching row of ``lookups``, preserving duplicates.

    Duplicates are counted before the join and exploded in chunks afterwards, so a hot key does not overload one task.
    """
    matched = (
        lookups.groupBy(*LEG_KEY)
        .count()
        .join(legs.select(*BEST_LEG_COLUMNS), list(LEG_KEY))
    )
    chunks = matched.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(_REPEATS_PER_CHUNK)))
    )
    chunk_end = F.least("count", F.col("first") + (_REPEATS_PER_CHUNK - 1))
    exploded = chunks.repartition(*LEG_KEY, "first").withColumn(
        "repeat", F.explode(F.sequence("first", chunk_end))
    )
    return exploded.select(*BEST_LEG_COLUMNS)


def reconcile_best_legs(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Return the mismatches between two best-leg tables, as ``batch_only``, ``stream_only`` or ``different``."""

    def nest_details(legs: DataFrame, side: str) -> DataFrame:
        return legs.select(*LEG_KEY, F.struct(*FLIGHT_DETAILS).alias(side))

    def flatten_details(side: str) -> list[Column]:
        return [F.col(side)[name].alias(f"{side}_{name}") for name in FLIGHT_DETAILS]

    status = (
        F.when(F.col("stream").isNull(), "batch_only")
        .when(F.col("batch").isNull(), "stream_only")
        .otherwise("different")
    )
    return (
        nest_details(batch, "batch")
        .join(nest_details(stream, "stream"), list(LEG_KEY), "full")
        .filter(~F.col("batch").eqNullSafe(F.col("stream")))
        .select(
            *KEY_COLUMNS,
            status.alias("status"),
            *flatten_details("batch"),
            *flatten_details("stream"),
        )
    )


def deduplicate_leg_candidates(messages: DataFrame) -> DataFrame:
    """Keep the first message per key and delay, since a later one with the same delay cannot change the best leg.

    Partial aggregation drops duplicates before the shuffle, reducing a hot key to its distinct delays.
    """
    earliest = F.min(F.struct("message_id", "carrier", "flight_num")).alias("first")
    return (
        usable_legs(messages)
        .groupBy(*LEG_KEY, "arr_delay")
        .agg(earliest)
        .select(*LEG_KEY, "arr_delay", "first.*")
    )


def best_leg_changes(
    candidates: DataFrame, history: DataFrame | None = None, *, any_order: bool = False
) -> DataFrame:
    """Return the candidates whose delay is strictly below their key's ``previous_delay``, in ``message_id`` order.

    ``candidates`` is the output of ``deduplicate_leg_candidates`` and ``history`` holds previously logged changes.
    Unless ``any_order`` is set, a key's logged changes must have lower message IDs than its candidates.
    """
    preceding_rows = (
        Window.partitionBy(*LEG_KEY)
        .orderBy("message_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_delay = F.min("arr_delay").over(preceding_rows)
    join_key = list(LEG_KEY)
    if history is not None:
        logged = history.join(candidates, join_key, "left_semi").groupBy(join_key)
        logged = logged.agg(
            F.min("arr_delay").alias("standing"), F.max("message_id").alias("last_id")
        )
        error_message = F.format_string(
            "Message %d arrived after message %d was logged", "message_id", "last_id"
        )
        is_out_of_order = (F.col("message_id") < F.col("last_id")) & (not any_order)
        logged_delay = F.when(is_out_of_order, F.raise_error(error_message)).otherwise(
            F.col("standing")
        )
        candidates = candidates.join(logged, join_key, "left")
        previous_delay = F.least(previous_delay, logged_delay)
    return (
        candidates.withColumn("previous_delay", previous_delay)
        .filter(
            F.col("previous_delay").isNull()
            | (F.col("arr_delay") < F.col("previous_delay"))
        )
        .select(
            "message_id",
            *KEY_COLUMNS,
            "carrier",
            "flight_num",
            "arr_delay",
            "previous_delay",
        )
    )
