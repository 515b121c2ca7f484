"""Streaming traffic counts over the route topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.operators.sketches import count_frequent_routes, frequent_routes
from skyledger.operators.traffic import airport_traffic, get_busiest_airports
from skyledger.schema import ROUTE_LAYOUT
from skyledger.sinks.text import write_keyed_text
from skyledger.sinks.versioned import VersionedTable
from skyledger.sources.topics import read_flight_stream
from skyledger.streaming.runner import (
    REFRESH_INTERVAL,
    Trigger,
    maintain_table,
    snapshot_stream,
)

BUSY_ROUTE_SHARE = 0.002


def stream_top_airports(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the ``k`` busiest airports as a table and as ``airport flights`` lines, busiest first.

    No snapshot is written until at least one airport has been counted.
    """

    def write_snapshot(table: VersionedTable, folder: str) -> None:
        top_airports = table.read()
        if storage.is_finished(spark, folder) or not top_airports.isEmpty():
            write_keyed_text(
                top_airports,
                folder,
                ["airport"],
                "flights",
                order=["rank"],
                separator=" ",
            )

    traffic = airport_traffic(read_flight_stream(spark, topic, ROUTE_LAYOUT))
    return snapshot_stream(
        traffic,
        output,
        lambda df: get_busiest_airports(df, k),
        trigger,
        snapshot=write_snapshot,
    )


def stream_approx_busiest_routes(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    trigger: Trigger = REFRESH_INTERVAL,
    share: float = BUSY_ROUTE_SHARE,
) -> StreamingQuery:
    """Track every route with at least ``share`` of all messages, using a frequent-items sketch of ``5 / share`` rows.

    State size is bounded regardless of the number of routes. The count error is at most ``0.1 * share`` of all
    messages, and no route below ``0.8 * share`` is listed. ``<output>/table`` stores the sketch, which
    ``frequent_routes`` reads.
    """

    def update_sketch(table: VersionedTable, routes: DataFrame, batch_id: int) -> None:
        previous_sketch = table.read() if table.exists() else None
        table.replace(
            count_frequent_routes(routes, previous_sketch, round(5 / share)), batch_id
        )

    def write_snapshot(table: VersionedTable, folder: str) -> None:
        busiest_routes = frequent_routes(table.read(), share)
        order = [F.desc("flights"), *ROUTE_LAYOUT]
        write_keyed_text(
            busiest_routes, folder, ROUTE_LAYOUT, "flights", order=order, separator=" "
        )

    routes = read_flight_stream(spark, topic, ROUTE_LAYOUT).select(*ROUTE_LAYOUT)
    return maintain_table(
        routes, "append", update_sketch, output, trigger, write_snapshot
    )
