"""Incrementally merge deliveries into the table at ``<output>/table``.

The input may contain one or more new deliveries. They are applied oldest first, one commit each, without needing the
source rows of earlier deliveries. Already merged deliveries are skipped, so jobs are idempotent and resumable.
A delivery must be complete when first submitted. Its row count and an order-independent checksum are stored in
``<output>/_deliveries``; resubmitting the same name with different rows fails the job before it writes anything.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.functions.schedule import between_days
from skyledger.operators import merges
from skyledger.operators.cleaning import is_complete
from skyledger.operators.legs import BEST_LEG_COLUMNS
from skyledger.operators.merges import FLIGHT_KEY, MergeRule
from skyledger.schema import LEG_LAYOUT
from skyledger.scratch import cached, materialized
from skyledger.sinks.tables import replace_partitions
from skyledger.sinks.versioned import VersionedTable, job_table
from skyledger.sources.lines import decode_lines, read_lines
from skyledger.sources.tables import read_stored


class ChangedDeliveryError(Exception):
    """Raised when an already merged delivery is resubmitted with different rows."""


def _read_monthly_deliveries(spark: SparkSession, flights: str) -> DataFrame:
    return read_stored(spark, flights).withColumn(
        "delivery", F.substring(F.col("loaded_on").cast("string"), 1, 7)
    )


def filter_new_deliveries(df: DataFrame, output: str) -> DataFrame:
    """Return rows from deliveries not yet in ``<output>/table``, after checking that merged ones are unchanged."""
    spark = df.sparkSession
    table = job_table(df.sparkSession, output)
    # xxhash64 skips nulls, so include null flags to detect a value moving to another column.
    row_hash = F.xxhash64(
        *(part for name in sorted(df.columns) for part in (df[name], df[name].isNull()))
    )
    fingerprints = df.groupBy("delivery").agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20)")).cast("string")
    )
    for name, count, digest in fingerprints.dropna().collect():
        path = storage.join(output, "_deliveries", f"{quote(name, safe='')}.json")
        fingerprint = {"rows": count, "hash": digest}
        if not table.holds(name):
            storage.write_json(spark, path, fingerprint)
        elif (
            storage.exists(spark, path)
            and (expected := storage.read_json(spark, path)) != fingerprint
        ):
            raise ChangedDeliveryError(
                f"Delivery {name} has {count} rows, which are not the {expected['rows']} that were merged under its "
                "name. Give each delivery only when it is complete, or merge all again into a new output folder."
            )
    return df.filter(~F.col("delivery").isin(table.deliveries()))


def merge_deliveries(df: DataFrame, rule: MergeRule, output: str) -> DataFrame:
    """Merge the result of ``filter_new_deliveries`` into ``<output>/table``, and return the table's current rows.

    The input is aggregated once and staged sorted by delivery, so reading one delivery back skips the others.
    """
    updates = rule.prepare(df).withColumn("name", F.col("delivery"))
    table = job_table(df.sparkSession, output)
    with materialized(
        rule.fold(updates, "name").sortWithinPartitions("name"), "deliveries"
    ) as staged:
        upsert = _upsert_by_date if "flight_date" in rule.keys else _upsert_full_rewrite
        upsert(staged, rule, table)
    return table.read() if table.exists() else rule.fold(updates)


def _select_delivery(staged: DataFrame, name: str) -> DataFrame:
    return staged.filter(F.col("name") == name).drop("name")


def _upsert_full_rewrite(
    staged: DataFrame, rule: MergeRule, table: VersionedTable
) -> None:
    """Rewrite the table for each delivery. With no date in the key, it stays small and a delivery updates most rows."""
    for (name,) in sorted(staged.select("name").distinct().collect()):
        updates = _select_delivery(staged, name)
        table.replace(
            rule.fold(updates.unionByName(table.read())) if table.exists() else updates,
            name,
        )


def _upsert_by_date(staged: DataFrame, rule: MergeRule, table: VersionedTable) -> None:
    """Upsert only each delivery's keys. Most rows are newer than all stored data; only late rows need a lookup."""
    day = F.unix_date("flight_date")
    high_watermark = (
        table.read_with_superseded().agg(F.max(day)).first()[0]
        if table.exists()
        else None
    )
    for name, min_day, max_day in sorted(
        staged.groupBy("name").agg(F.min(day), F.max(day)).collect()
    ):
        updates = _select_delivery(staged, name)
        if high_watermark is None or high_watermark < min_day:
            table.upsert(updates, rule.keys, name)
        else:
            is_late = between_days("flight_date", min_day, min(max_day, high_watermark))
            with cached(updates.filter(is_late), eager=True) as late_updates:
                merged = rule.fold(
                    late_updates.unionByName(
                        table.read(among=late_updates).filter(is_late)
                    )
                )
                table.upsert(
                    updates.filter(~is_late).unionByName(merged), rule.keys, name
                )
        high_watermark = (
            max_day if high_watermark is None else max(high_watermark, max_day)
        )


def incremental_route_delay(
    spark: SparkSession, flights: str, output: str
) -> DataFrame:
    """Merge flights, one month of ``loaded_on`` at a time, into the mean arrival delay per route and carrier."""
    means = merge_deliveries(
        filter_new_deliveries(_read_monthly_deliveries(spark, flights), output),
        merges.ROUTE_DELAY,
        output,
    )
    return means.select(
        *merges.ROUTE_DELAY.keys, "flights", "avg_delay", "last_delivery"
    )


def incremental_best_legs(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Merge seven-field extracts, one folder at a time, into the best-leg table, recording each leg's ``delivery``."""
    raw_lines = read_lines(spark, lines).withColumn(
        "delivery", F.substring_index("source_file", "/", 1)
    )
    legs = decode_lines(
        filter_new_deliveries(raw_lines.drop("source_file"), output), LEG_LAYOUT
    )
    return merge_deliveries(legs, merges.BEST_LEGS, output).select(
        *BEST_LEG_COLUMNS, "delivery"
    )


def flight_corrections_upsert(
    spark: SparkSession, flights: str, output: str
) -> DataFrame:
    """Upsert the latest version of every flight, one month of ``loaded_on`` at a time, and count its versions.

    Rows with an incomplete flight key go to ``<output>/quarantine``, partitioned by delivery.
    """
    updates = filter_new_deliveries(_read_monthly_deliveries(spark, flights), output)
    replace_partitions(
        updates.filter(~is_complete(FLIGHT_KEY)),
        storage.join(output, "quarantine"),
        ["delivery"],
    )
    current = merge_deliveries(updates, merges.FLIGHT_CORRECTIONS, output)
    return current.select(
        *FLIGHT_KEY, "flight_id", "dep_delay", "arr_delay", "versions"
    )
